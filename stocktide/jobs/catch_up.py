"""Keep the central table in sync with the ledgers, detecting changed dates automatically."""

from collections.abc import Container
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stocktide.functions.text import is_blank
from stocktide.jobs.incremental import filter_up_to_watermarks, upload_new_rows
from stocktide.jobs.publish import publish, publish_rows
from stocktide.jobs.retention import ARCHIVED_TOTALS
from stocktide.jobs.upload import TOTALS, stage_upload
from stocktide.operators.totals import compute_partition_totals
from stocktide.period import Period
from stocktide.sources.audit import build_outcome_metadata
from stocktide.sources.central import CentralTable
from stocktide.sources.folders import generate_unique_name
from stocktide.sources.lake import NULL_PARTITION_VALUE, Lake
from stocktide.sources.ledger import LedgerSource
from stocktide.sources.sites import Delivery, Sites, fetch_period

PUBLISHED_UPLOADS = "published_uploads"


@dataclass(frozen=True)
class CatchUpResult:
    """The republished periods, the archived days that could not be fully rebuilt, and the number of failed sites."""

    published: list[Period]
    waiting: list[Period]
    failed_sites: int


def run_catch_up(
    source: LedgerSource | Sites, lake: Lake, central: CentralTable, open_from: date
) -> CatchUpResult:
    """Upload all new rows, then rebuild the dates affected by uploads from the ledgers and republish them.

    When run instead of the nightly pipeline, this also picks up late-arriving rows. A date is never published from
    the lake's existing contents alone:

    - A date in the lake is re-uploaded first, which removes duplicates and fills gaps. Partitions of failed sites
      and of warehouses outside these ledgers are left unchanged.
    - An archived date is aggregated directly from the ledgers to avoid duplicates in the archive. If a site fails or
      the ledgers lack a warehouse's historical rows, its published values are kept and the date stays pending.
    - A date before `open_from` is closed. Its late-arriving rows are uploaded to the lake but not published.

    Uploads are marked as published only at the end of a run, so the next run recovers from an interrupted one.
    """
    run_name = generate_unique_name("catch-up")
    published = []
    deferred = []
    with lake.audit.run(run_name) as run_metadata:
        failed_sites = upload_new_rows(source, lake).failed_sites
        pending_dates = _collect_dates(
            _get_unpublished_uploads(lake).filter(F.col("stock_date") >= open_from)
        )
        archived_dates = (
            pending_dates & _collect_dates(lake.audit.rows(ARCHIVED_TOTALS))
            if lake.audit.has(ARCHIVED_TOTALS)
            else set()
        )
        for period in [
            Period(day, day) for day in sorted(archived_dates)
        ] + Period.covering(pending_dates - archived_dates):
            fetch_result = fetch_period(source, period)
            ledger_df, failed_sites = filter_up_to_watermarks(
                fetch_result.rows, lake
            ), max(failed_sites, len(fetch_result.failures))
            if period.first not in archived_dates:
                with lake.load(
                    generate_unique_name("rebuild"),
                    lake.paths(period, _get_covered_warehouses(source, fetch_result)),
                ) as load:
                    stage_upload(load, ledger_df)
                publish(lake, central, period, mode="replace")
            elif fetch_result.failures or not _is_day_complete(ledger_df, period, lake):
                deferred.append(period)
                pending_dates.remove(period.first)
                continue
            else:
                publish_rows(ledger_df, central, lake.audit, period, mode="replace")
            published.append(period)
        with lake.load(run_name) as load:
            load.keep(
                PUBLISHED_UPLOADS,
                _get_unpublished_uploads(lake).filter(
                    F.col("stock_date").isin(pending_dates)
                ),
            )
        run_metadata.update(
            build_outcome_metadata(failed_sites), published=published, waiting=deferred
        )
    return CatchUpResult(published, deferred, failed_sites)


def _collect_dates(df: DataFrame) -> set[date]:
    return {day for (day,) in df.select("stock_date").distinct().collect()}


def _get_covered_warehouses(
    source: LedgerSource | Sites, fetch_result: Delivery
) -> Container[str]:
    """Return the successful sites or, for a single ledger, every warehouse it has ever had plus the null partition."""
    if fetch_result.warehouses is not None:
        return fetch_result.warehouses
    return {
        NULL_PARTITION_VALUE,
        *(bounds.warehouse_id for bounds in source.warehouse_bounds().collect()),
    }


def _is_day_complete(ledger_df: DataFrame, day: Period, lake: Lake) -> bool:
    """Check that each warehouse uploaded for an archived day still has a ledger row at or below its `max_id`."""
    uploaded_totals_df = (
        lake.audit.rows(ARCHIVED_TOTALS)
        .filter(day.covers())
        .drop("run")
        .unionByName(compute_partition_totals(lake.read(day)))
    )
    min_ids_df = ledger_df.groupBy("warehouse_id").agg(F.min("id").alias("oldest"))
    joined_df = uploaded_totals_df.filter(~is_blank("warehouse_id")).join(
        min_ids_df, "warehouse_id", "left"
    )
    return joined_df.filter(
        F.isnull("oldest") | (F.col("oldest") > F.col("max_id"))
    ).isEmpty()


def _get_unpublished_uploads(lake: Lake) -> DataFrame:
    """Return the (`upload`, `stock_date`) pairs that no catch-up run has published yet."""
    uploads_df = (
        lake.audit.rows(TOTALS)
        .select(F.col("run").cast("string").alias("upload"), "stock_date")
        .distinct()
    )
    if not lake.audit.has(PUBLISHED_UPLOADS):
        return uploads_df
    return uploads_df.join(
        lake.audit.rows(PUBLISHED_UPLOADS), uploads_df.columns, "anti"
    )
