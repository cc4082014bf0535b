"""Publishing the visit stream's closed hourly windows to the statistics table, which has narrower column types."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, TimestampNTZType

from stocktide.functions.dates import to_utc_ntz
from stocktide.functions.ranges import fits_schema, out_of_range_columns
from stocktide.operators.joins import anti_join
from stocktide.operators.visits import STATS_KEY
from stocktide.period import Period
from stocktide.schemas import VISIT_STATS, build_schema
from stocktide.scratch import materialize
from stocktide.sources.folders import Folder
from stocktide.sources.table import Table
from stocktide.sources.visit_stats import VisitStats

QUARANTINED_HOURS_SCHEMA = build_schema(
    interval_timestamp=TimestampNTZType(),
    last_action=StringType(),
    duration=LongType(),
    reason=StringType(),
)


def get_quarantine_table(job_folder: Folder) -> Table:
    """Return the job's quarantine table, which stores untruncated rows that overflow the statistics table's types."""
    return Table(
        job_folder.spark,
        job_folder / "quarantine",
        QUARANTINED_HOURS_SCHEMA,
        F.to_date("interval_timestamp"),
    )


def publish_closed_hours(
    closed_hours_df: DataFrame, stats_table: VisitStats, quarantine: Table
) -> DataFrame:
    """Append each unpublished (hour, action) row, or quarantine it if it is out of range. Return the appended rows.

    Rows already in either target are skipped and closed hours are immutable, so the job is idempotent and safe
    to rerun after a failure at any point. Only the date range of the input is read from the targets.
    """
    hours_df = materialize(
        closed_hours_df.withColumn(
            "interval_timestamp", to_utc_ntz("interval_timestamp")
        )
    )
    min_date, max_date = hours_df.agg(
        F.min(F.to_date("interval_timestamp")), F.max(F.to_date("interval_timestamp"))
    ).first()
    if min_date is None:
        return hours_df
    period = Period(min_date, max_date)
    quarantine_snapshot = quarantine.snapshot()
    is_valid = fits_schema(VISIT_STATS)
    unpublished_df = anti_join(hours_df, stats_table.read(period), STATS_KEY)
    pending_df = materialize(
        anti_join(
            unpublished_df,
            quarantine_snapshot.read(quarantine_snapshot.days_in(period)),
            STATS_KEY,
        )
    )
    valid_count, rejected_count = pending_df.agg(
        F.count_if(is_valid), F.count_if(~is_valid)
    ).first()
    if rejected_count:
        reason = F.concat(
            F.lit("too large: "),
            F.array_join(out_of_range_columns(VISIT_STATS)["column_name"], ", "),
        )
        quarantine_snapshot.commit(
            pending_df.filter(~is_valid).withColumn("reason", reason)
        )
    if valid_count:
        stats_table.append(pending_df.filter(is_valid).withColumn("id", F.lit(None)))
    return pending_df.filter(is_valid)
