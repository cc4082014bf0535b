"""Central ledger for warehouses whose databases assign row ids independently."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StructField, StructType

from stocktide.functions.dates import stock_day
from stocktide.functions.text import is_blank
from stocktide.operators.joins import look_up
from stocktide.schemas import LOCAL_ROWS
from stocktide.scratch import materialize
from stocktide.sources.audit import AuditTrail
from stocktide.sources.folders import Location, generate_unique_name
from stocktide.sources.merge import Merge
from stocktide.sources.table import Table

KEY_COLUMNS = ("warehouse_id", "local_id")
REJECTED_ROWS = "rejected_rows"
STORAGE_SCHEMA = StructType(
    [
        StructField("id", LongType()),
        *LOCAL_ROWS,
        StructField("first_run", IntegerType()),
    ]
)


class CentralLedger:
    """A ledger with one row per warehouse and local id, identified by a stable, global surrogate key, `id`."""

    def __init__(self, spark: SparkSession, path: Location):
        self.table = Table(spark, path, STORAGE_SCHEMA, stock_day(), numbered=True)
        self.audit = AuditTrail(spark, self.table.folder / "_audit")

    def read(self) -> DataFrame:
        """Return the ledger rows, each with the number of the merge run that first inserted it."""
        return self.table.read().drop("row_no")

    def merge(self, source_df: DataFrame) -> int:
        """Atomically upsert warehouse-local rows and return the number of rows inserted or updated.

        Duplicate keys, within or across runs, resolve to the row with the highest `row_no`. New rows get ids above
        all earlier ones, increasing with the local id within a warehouse. Rows without a warehouse are quarantined.
        Only date partitions with inserted or updated rows are rewritten.
        """
        run_name = generate_unique_name("merge")
        snapshot = self.table.snapshot()
        run_number = snapshot.notes.get("runs", 0) + 1
        with self.audit.run(run_name) as run_metadata:
            is_rejected = is_blank("warehouse_id")
            self.audit.keep(
                REJECTED_ROWS,
                run_name,
                source_df.filter(is_rejected).withColumn(
                    "reason", F.lit("blank_warehouse")
                ),
            )
            existing_df = snapshot.read().select(
                *KEY_COLUMNS, "id", "first_run", F.col("row_no").alias("known_row_no")
            )
            is_new_or_updated = F.isnull("id") | (
                F.col("row_no") > F.col("known_row_no")
            )
            changes_df = materialize(
                look_up(
                    _get_latest_per_key(source_df.filter(~is_rejected)),
                    existing_df,
                    KEY_COLUMNS,
                ).filter(is_new_or_updated)
            )
            # Range partitioning spreads the largest warehouse over many tasks while keeping ids increasing across them.
            generated_columns = {
                "id": F.coalesce("id", snapshot.new_id()),
                "first_run": F.coalesce("first_run", F.lit(run_number)),
            }
            upserts_df = materialize(
                changes_df.orderBy(*KEY_COLUMNS).withColumns(generated_columns)
            )
            Merge(snapshot, upserts_df, KEY_COLUMNS, keys_can_move=True).commit(
                upserts_df, {"runs": run_number}
            )
            run_metadata["rows"] = upserts_df.count()
        return run_metadata["rows"]


def _get_latest_per_key(df: DataFrame) -> DataFrame:
    latest_row = F.max(
        F.struct(*(name for name in LOCAL_ROWS.names if name not in KEY_COLUMNS))
    ).alias("newest")
    return df.groupBy(*KEY_COLUMNS).agg(latest_row).select(*KEY_COLUMNS, "newest.*")
