"""Convert the ledger's change data capture (CDC) feed into postings.

A posting is a ledger row with its originating `change_id` and a `weight`: 1 inserts the row into the
ledger, -1 retracts it, and 0 is a tombstone that prevents older changes from restoring a deleted id.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StructType

from stocktide.schemas import LEDGER, build_schema

POSTING_SCHEMA = StructType(
    [*build_schema(change_id=LongType(), weight=IntegerType()), *LEDGER]
)

PUT, FORGET, TAKE_BACK = 1, 0, -1


def get_latest_changes(changes: DataFrame) -> DataFrame:
    """Return one posting per id from its highest `change_id`, regardless of arrival order or redelivery."""
    weight = F.when(F.col("op") == "delete", FORGET).otherwise(PUT)
    return latest_postings(changes.withColumn("weight", weight))


def build_opening_postings(ledger: DataFrame) -> DataFrame:
    """Convert a ledger snapshot into initial postings that precede every change."""
    return ledger.select(
        F.lit(None).cast("long").alias("change_id"),
        F.lit(PUT).alias("weight"),
        *LEDGER.names
    )


def latest_postings(postings: DataFrame, *within: str) -> DataFrame:
    """Return the latest posting per id, optionally also grouping by the `within` columns."""
    state = F.struct(
        *(name for name in POSTING_SCHEMA.names if name not in ("id", *within))
    )
    latest = postings.groupBy("id", *within).agg(F.max(state).alias("state"))
    return latest.select("id", *within, "state.*").select(*POSTING_SCHEMA.names)


def compute_delta_postings(updates: DataFrame, current_state: DataFrame) -> DataFrame:
    """Compute the postings that apply `updates` to `current_state`.

    Changes no newer than the current state are ignored. Newer changes retract the existing row, if any.
    """
    joined = updates.select("id", F.struct(*POSTING_SCHEMA.names).alias("new")).join(
        current_state.select("id", F.struct(*POSTING_SCHEMA.names).alias("old")),
        "id",
        "left",
    )
    is_newer = F.col("old.change_id").isNull() | (
        F.col("new.change_id") > F.col("old.change_id")
    )
    retraction = (
        F.col("old")
        .withField("change_id", F.col("new.change_id"))
        .withField("weight", F.lit(TAKE_BACK))
    )
    postings = F.when(F.col("old.weight") == PUT, F.array(retraction, "new")).otherwise(
        F.array("new")
    )
    return joined.filter(is_newer).select(F.inline(postings))
