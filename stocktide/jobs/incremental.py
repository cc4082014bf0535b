"""Incremental uploads of rows added since the previous run, including late-arriving rows for earlier dates."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stocktide.functions.text import is_blank
from stocktide.jobs.upload import TOTALS, Upload, stage_upload
from stocktide.schemas import LEDGER
from stocktide.scratch import materialize
from stocktide.sources.folders import generate_unique_name
from stocktide.sources.lake import Lake
from stocktide.sources.ledger import LedgerSource, LedgerFilter
from stocktide.sources.sites import Sites, fetch

INITIAL_WATERMARKS = "starting_marks"


@dataclass(frozen=True)
class IncrementalUpload(Upload):
    """A committed upload of new rows."""

    def starting_marks(self) -> DataFrame:
        """Return each warehouse's watermark (`mark`) as of the start of this upload."""
        return self.lake.audit.rows(INITIAL_WATERMARKS, self.name)


def get_current_watermarks(lake: Lake) -> DataFrame:
    """Return each warehouse's watermark (`mark`), the highest id uploaded for it.

    Only the first incremental upload scans the lake. Later runs derive the watermarks from the stored initial
    watermarks and each upload's control totals, which still works after old dates are archived. The totals are
    committed atomically with their rows, so a watermark cannot advance past the data in the lake.
    """
    if lake.audit.has(INITIAL_WATERMARKS):
        watermark_dfs = [
            lake.audit.rows(INITIAL_WATERMARKS),
            lake.audit.rows(TOTALS).withColumnRenamed("max_id", "mark"),
        ]
    else:
        watermark_dfs = [
            lake.read()
            .filter(~is_blank("warehouse_id"))
            .withColumnRenamed("id", "mark")
        ]
    ids_df = reduce(
        DataFrame.unionByName,
        (df.select("warehouse_id", "mark") for df in watermark_dfs),
    )
    return ids_df.groupBy("warehouse_id").agg(F.max("mark").alias("mark"))


def upload_new_rows(source: LedgerSource | Sites, lake: Lake) -> IncrementalUpload:
    """Append the rows above each warehouse's watermark, or all of its rows if it has no watermark yet.

    A failed site's watermark does not advance, so a later run picks up its rows. Do not mix this with date-based
    uploads: they also advance the watermarks, past any late-arriving rows they skipped. Rows with a blank warehouse
    id cannot have a watermark, so they are filtered out rather than quarantined on every run.
    """
    run_name = generate_unique_name("incremental")
    with lake.load(run_name) as load:
        is_first_run = not lake.audit.has(INITIAL_WATERMARKS)
        watermarks_df = load.keep(INITIAL_WATERMARKS, get_current_watermarks(lake))

        def build_watermark_filter(
            ledger: LedgerSource, warehouses: Sequence[str] | None
        ) -> LedgerFilter:
            return LedgerFilter(
                None,
                warehouses,
                above_id=(
                    None
                    if is_first_run
                    else _get_source_watermark(ledger, warehouses, watermarks_df)
                ),
            )

        fetched = fetch(source, build_watermark_filter)
        stage_upload(
            load,
            fetched.rows.join(watermarks_df, "warehouse_id", "left")
            .filter(_is_new("id"))
            .select(*LEDGER.names),
        )
    return IncrementalUpload(lake, run_name, len(fetched.failures))


def filter_up_to_watermarks(df: DataFrame, lake: Lake) -> DataFrame:
    """Return the rows at or below their warehouse's watermark, which can be re-uploaded without advancing it."""
    watermarks_df = materialize(get_current_watermarks(lake))
    return (
        df.join(watermarks_df, "warehouse_id")
        .filter(~_is_new("id"))
        .select(*df.columns)
    )


def _is_new(id_column: str) -> Column:
    return ~is_blank("warehouse_id") & (
        F.isnull("mark") | (F.col(id_column) > F.col("mark"))
    )


def _get_source_watermark(
    source: LedgerSource, warehouses: Sequence[str] | None, watermarks_df: DataFrame
) -> int | None:
    """Return an id at or below which the source has no new rows for these warehouses, so reads can skip history."""
    lower_bound = F.when(_is_new("max_id"), F.coalesce("mark", F.col("min_id") - 1))
    bounds_df = source.warehouse_bounds(warehouses=warehouses).join(
        watermarks_df, "warehouse_id", "left"
    )
    return bounds_df.agg(F.coalesce(F.min(lower_bound), F.max("max_id"))).first()[0]
