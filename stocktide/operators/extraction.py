"""Id bounds and split points for partitioned ledger reads."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stocktide.functions.dates import stock_day
from stocktide.period import Period
from stocktide.sources.ledger import LedgerSource, LedgerFilter

# A KLL sketch of this size has a rank error of at most about 0.25% of the rows.
SPLIT_SKETCH_SIZE = 1024


def get_site_bounds(
    source: LedgerSource, sites: DataFrame, period: Period
) -> DataFrame:
    """Return each site's min id, max id and exclusive upper bound for a period, or nulls if it has no rows."""
    bounds = sites.select("warehouse_id").join(
        source.warehouse_bounds(period), "warehouse_id", "left"
    )
    return bounds.withColumn("upper_bound", F.col("max_id") + 1)


def extract_warehouse_rows(
    source: LedgerSource, warehouse_id: str, period: Period, num_ranges: int = 2
) -> DataFrame:
    """Read one warehouse's rows for a period in `num_ranges` id ranges, formatting the date as yyyy-MM-dd."""
    df = source.read(LedgerFilter(period, [warehouse_id]), num_ranges)
    return df.withColumn("stock_date", stock_day().cast("string"))


def compute_split_points(ledger: DataFrame, num_ranges: int = 8) -> DataFrame:
    """Return the ids that split each warehouse's ledger into `num_ranges` ranges of roughly equal row counts.

    Sketches are mergeable, so a large warehouse is never sorted in a single task. They store ids as
    64-bit integers, so every split point is an actual id, with no precision loss for large values.
    """
    ranks = F.lit([i / num_ranges for i in range(1, num_ranges)])
    sketches = ledger.groupBy("warehouse_id").agg(
        F.kll_sketch_agg_bigint("id", SPLIT_SKETCH_SIZE).alias("ids"),
        F.count("*").alias("total_rec"),
    )
    split_points = F.posexplode(F.kll_sketch_get_quantile_bigint("ids", ranks)).alias(
        "place", "split_id"
    )
    return sketches.select("warehouse_id", "total_rec", split_points).select(
        "warehouse_id", (F.col("place") + 1).alias("cut"), "split_id", "total_rec"
    )
