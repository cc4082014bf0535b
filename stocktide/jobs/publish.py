"""Jobs that aggregate the lake into the central table and deduplicate that table."""

from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stocktide.functions.dates import stock_day
from stocktide.functions.ranges import fits_schema, out_of_range_columns
from stocktide.operators.central import get_latest_records
from stocktide.operators.consolidation import summarize
from stocktide.period import Period
from stocktide.schemas import CENTRAL, SUMMARY_KEY
from stocktide.scratch import cached, materialize
from stocktide.sources.audit import AuditTrail
from stocktide.sources.central import CentralTable
from stocktide.sources.folders import generate_unique_name
from stocktide.sources.lake import Lake
from stocktide.sources.parquet import conform_to_schema

MODES = ("append", "replace", "upsert")
REJECTED_SUMMARIES = "rejected_summaries"


@dataclass(frozen=True)
class PublishResult:
    """A run's input schema and row count, and the number of summary rows it published and quarantined."""

    name: str
    lake_schema: str
    lake_rows: int
    published: int
    rejected: int


def publish(
    lake: Lake,
    central: CentralTable,
    period: Period | None = None,
    mode: str = "append",
) -> PublishResult:
    """Aggregate the lake, or one period of it, by date and item, and write the result to the central table.

    `append` adds the summary and keeps existing rows. `replace` first deletes the period's rows, or all rows
    if no period is given. `upsert` updates the latest row for each date and item and inserts the rest.
    Summary rows that are out of range for the table's column types are quarantined in the lake's audit trail.
    """
    return publish_rows(lake.scan(period), central, lake.audit, period, mode)


def publish_rows(
    df: DataFrame,
    central: CentralTable,
    audit: AuditTrail,
    period: Period | None = None,
    mode: str = "append",
) -> PublishResult:
    """Like `publish`, for any DataFrame of lake rows."""
    if mode not in MODES:
        raise ValueError(f"mode must be one of {MODES}, not {mode!r}")
    run_name = generate_unique_name("publish")
    is_valid = fits_schema(CENTRAL)
    filtered_df = df if period is None else df.filter(period.covers())
    with audit.run(run_name) as run_metadata, cached(
        summarize(filtered_df)
    ) as summary_df:
        counts = summary_df.agg(
            F.zeroifnull(F.sum("total_rec")).alias("lake_rows"),
            F.count_if(is_valid).alias("published"),
            F.count_if(~is_valid).alias("rejected"),
        ).first()
        result = PublishResult(run_name, df.schema.simpleString(), **counts.asDict())
        audit.keep(
            REJECTED_SUMMARIES,
            run_name,
            summary_df.filter(~is_valid).withColumn(
                "misfits", out_of_range_columns(CENTRAL)
            ),
        )
        valid_df = summary_df.filter(is_valid).withColumn("id", F.lit(None))
        central.create()
        if mode == "append":
            central.append(conform_to_schema(valid_df, CENTRAL))
        elif mode == "replace":
            central.replace(period, conform_to_schema(valid_df, CENTRAL))
        elif result.published:
            central.upsert(
                conform_to_schema(_reuse_existing_ids(valid_df, central), CENTRAL)
            )
        run_metadata.update(asdict(result))
    return result


def count_summaries_by_date(central: CentralTable) -> DataFrame:
    """Count the central table's summary rows for each date."""
    return (
        central.row_counts().groupBy(stock_day()).agg(F.sum("records").alias("records"))
    )


def deduplicate(central: CentralTable, period: Period | None = None) -> DataFrame:
    """Keep only the latest row for each date and item. Return those rows with `copies` and `conflicting`."""
    latest_df = materialize(get_latest_records(central.read(period)))
    central.replace(period, latest_df.select(*CENTRAL.names))
    return latest_df


def _reuse_existing_ids(summary_df: DataFrame, central: CentralTable) -> DataFrame:
    """Assign each summary row the id of the latest central row with the same date and item, if one exists."""
    period = Period(*summary_df.agg(F.min("stock_date"), F.max("stock_date")).first())
    latest_ids_df = (
        central.read(period)
        .groupBy(stock_day(), "item_name")
        .agg(F.max("id").alias("id"))
    )
    return summary_df.drop("id").join(latest_ids_df, list(SUMMARY_KEY), "left")
