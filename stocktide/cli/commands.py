"""CLI commands. Each function's parameters map to options (see `cli.options`), and its return value is printed."""

from collections.abc import Callable, Mapping
from datetime import date
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stocktide.cli.options import VISIT_JOBS
from stocktide.errors import StockError
from stocktide.jobs.catch_up import run_catch_up
from stocktide.jobs.central_ledger import CentralLedger
from stocktide.jobs.compaction import CompactionResult, compact
from stocktide.jobs.gather import Gathering, gather
from stocktide.jobs.incremental import upload_new_rows
from stocktide.jobs.ledger import apply_changes, insert_lines, load_lines, validate
from stocktide.jobs.migration import publish_in_place, migrate_lake
from stocktide.jobs.nightly import run_nightly
from stocktide.jobs.publish import (
    PublishResult,
    count_summaries_by_date,
    deduplicate,
    publish,
)
from stocktide.jobs.query import query_lake
from stocktide.jobs.refresh import IncrementalStockOnHand, IncrementalSummary
from stocktide.jobs.retention import archive_before
from stocktide.jobs.upload import Upload, backfill, upload, upload_resumably
from stocktide.jobs.visit_stats import publish_closed_hours, get_quarantine_table
from stocktide.operators.consolidation import preview
from stocktide.operators.reconciliation import (
    reconcile_central_with_lake,
    reconcile_lake_with_ledger,
)
from stocktide.operators.totals import describe_columns
from stocktide.period import Period
from stocktide.plans import catalog
from stocktide.sources.archive import Archive
from stocktide.sources.audit import AuditTrail
from stocktide.sources.central import CentralTable
from stocktide.sources.folders import Folder
from stocktide.sources.foreign_lake import ForeignLake
from stocktide.sources.lake import Lake
from stocktide.sources.ledger import LedgerSource, LedgerFilter
from stocktide.sources.locations import WritableLedger
from stocktide.sources.sites import Sites, read_once
from stocktide.sources.table import Table, read_table, find_superseded_folders
from stocktide.sources.visit_stats import VisitStats
from stocktide.streaming.job import StreamJob
from stocktide.streaming.sources import read_tick_stream
from stocktide.streaming.stock import (
    ContinuousUploadJob,
    ChangeFeedJob,
    LakeConsolidationJob,
)
from stocktide.streaming.visits import ClosedHoursJob, PublishedHoursJob

Command = Callable[..., Any]

COMMANDS: dict[str, Command] = {}


def command(name: str) -> Callable[[Command], Command]:
    """Register the decorated function as the subcommand `name`."""
    return lambda func: COMMANDS.setdefault(name, func)


@command("setup")
def create_targets(
    ledger: WritableLedger | None = None,
    lake: Lake | None = None,
    central: CentralTable | None = None,
    visit_stats: VisitStats | None = None,
) -> None:
    """Create the given targets if they do not already exist."""
    for target in (ledger, lake, central, visit_stats):
        if target is not None:
            target.create()


@command("upload")
def upload_period(
    source: LedgerSource,
    lake: Lake,
    period: Period,
    warehouses: list[str] | None = None,
    upload_mode: str = "append",
    name: str | None = None,
) -> DataFrame | list[str]:
    """Upload a period to the lake. Named uploads run one day at a time and can be resumed."""
    if name is None:
        return upload(source, period, lake, warehouses, upload_mode).per_warehouse()
    results = upload_resumably(
        source, period, lake, name, warehouses=warehouses, mode=upload_mode
    )
    return [result.name for result in results]


@command("upload-new")
def upload_new(source: LedgerSource, lake: Lake) -> DataFrame:
    """Incrementally upload the rows each warehouse has added since its last upload."""
    return upload_new_rows(source, lake).per_warehouse()


@command("backfill")
def upload_history(source: LedgerSource, lake: Lake) -> DataFrame:
    """Backfill a new lake with the full history, verified by control totals."""
    return backfill(source, lake)


@command("gather")
def gather_sites(
    sites: DataFrame,
    sources: Mapping[str, LedgerSource],
    lake: Lake,
    period: Period,
    warehouses: list[str] | None = None,
    upload_mode: str = "append",
    at_once: int = 4,
) -> DataFrame:
    """Upload a period from each site's ledger, continuing if a site fails. Use --warehouses to retry failed sites."""
    selected_sites = _resolve_source(
        None,
        sites.filter(LedgerFilter(warehouses=warehouses).condition()),
        sources,
        at_once,
    )
    result = gather(selected_sites, period, lake, upload_mode)
    _raise_on_failed_sites(result)
    return result.report()


@command("take-over")
def take_over_lake(old_lake: ForeignLake, lake: Lake) -> DataFrame:
    """Migrate an externally written lake to a new lake, verified by control totals."""
    return migrate_lake(old_lake, lake)


@command("publish-old")
def publish_old_lake(
    old_lake: ForeignLake,
    central: CentralTable,
    audit: AuditTrail,
    lake: Lake | None = None,
    period: Period | None = None,
) -> PublishResult:
    """Consolidate an externally written lake without migrating it, optionally together with the current lake."""
    return publish_in_place(old_lake, central, audit, lake, period)


@command("preview")
def preview_summary(lake: Lake, period: Period | None = None) -> DataFrame:
    """Show the first rows of the lake's summary, without publishing it."""
    return preview(lake.read(period))


@command("publish")
def publish_summary(
    lake: Lake,
    central: CentralTable,
    period: Period | None = None,
    mode: str = "append",
) -> PublishResult:
    """Consolidate the lake, or a period of it, into the central table."""
    if mode == "replace" and period is None:
        raise StockError(
            "name the --period to replace, or dates that the lake no longer holds would be cleared too"
        )
    return publish(lake, central, period, mode)


@command("browse")
def browse_central(central: CentralTable) -> DataFrame:
    """Show the central table's row count for each date."""
    return count_summaries_by_date(central).orderBy("stock_date")


@command("read")
def read_stored(table: Folder) -> DataFrame:
    """Show the rows of a stored table, or export them as plain Parquet."""
    return read_table(table)


@command("deduplicate")
def clean_central(central: CentralTable, period: Period | None = None) -> DataFrame:
    """Keep the latest row per date and item in the central table, and list the keys that had duplicates."""
    return deduplicate(central, period).filter(F.col("copies") > 1)


@command("nightly")
def nightly(
    lake: Lake,
    central: CentralTable,
    period: Period,
    source: LedgerSource | None = None,
    sites: DataFrame | None = None,
    sources: Mapping[str, LedgerSource] | None = None,
    upload_mode: str = "append",
    at_once: int = 4,
) -> DataFrame:
    """Run the nightly pipeline: set up, upload from one source or multiple sites, publish and list the results."""
    result = run_nightly(
        _resolve_source(source, sites, sources, at_once),
        period,
        lake,
        central,
        upload_mode,
    )
    _raise_on_failed_sites(result.upload)
    return result.listing.orderBy("stock_date")


@command("catch-up")
def publish_new(
    lake: Lake,
    central: CentralTable,
    open_from: date,
    source: LedgerSource | None = None,
    sites: DataFrame | None = None,
    sources: Mapping[str, LedgerSource] | None = None,
    at_once: int = 4,
) -> list[Period]:
    """Upload new and late-arriving rows from one source or multiple sites, and republish the affected dates."""
    result = run_catch_up(
        _resolve_source(source, sites, sources, at_once), lake, central, open_from
    )
    if result.failed_sites or result.waiting:
        deferred_dates = [str(day.first) for day in result.waiting]
        raise StockError(
            f"{result.failed_sites} sites failed; archived days that could not be rebuilt: {deferred_dates}"
        )
    return result.published


@command("sql")
def run_sql(
    lake: Lake, text: str, parameters: dict | None = None, period: Period | None = None
) -> DataFrame:
    """Run SQL, with :name parameters, over the lake."""
    return query_lake(lake, text, parameters, period)


@command("describe")
def describe_lake(lake: Lake, period: Period | None = None) -> DataFrame:
    """List the lake's columns with their types and missing-value counts."""
    return describe_columns(lake.scan(period))


@command("check-lake")
def check_lake(
    lake: Lake, source: LedgerSource, warehouses: list[str] | None = None
) -> DataFrame:
    """Reconcile the lake with the ledger and list missing, duplicate and mismatched ids."""
    ledger_filter = LedgerFilter(warehouses=warehouses)
    return reconcile_lake_with_ledger(
        lake.read().filter(ledger_filter.condition()), source.read(ledger_filter)
    )


@command("check-central")
def check_central(
    central: CentralTable, lake: Lake, period: Period | None = None
) -> DataFrame:
    """List the dates and items whose published values do not match the lake's totals."""
    return reconcile_central_with_lake(central.read(period), lake.read(period)).filter(
        F.col("status") != "equal"
    )


@command("compact")
def compact_lake(lake: Lake, period: Period | None = None) -> CompactionResult:
    """Compact the lake's small files and drop exact duplicates."""
    return compact(lake, period)


@command("archive")
def archive_dates(lake: Lake, archive: Archive, before: date) -> list[date]:
    """Move old dates from the lake to a monthly archive."""
    return archive_before(lake, archive, before)


@command("recover")
def recover_lake(lake: Lake) -> list[str]:
    """Complete a load that was interrupted while being committed to the lake."""
    return lake.recover()


@command("leftovers")
def list_leftovers(
    lake: Lake | None = None, table: Folder | None = None
) -> list[Folder]:
    """List the folders that may be deleted while no job is using the lake or table."""
    return (lake.leftovers() if lake else []) + (
        find_superseded_folders(table) if table else []
    )


@command("load-files")
def load_files(
    files: DataFrame, ledger: WritableLedger, audit: AuditTrail | None = None
) -> DataFrame:
    """Append rows from text files to a file-based or database ledger, and quarantine invalid lines."""
    if isinstance(ledger, Table):
        return load_lines(files, ledger, audit).per_line().groupBy("status").count()
    if audit is None:
        raise StockError(
            "name an --audit folder for the lines that cannot go into the database"
        )
    return insert_lines(files, ledger, audit).groupBy("status").count()


@command("apply-changes")
def correct_ledger(changes: DataFrame, ledger_table: Table) -> None:
    """Merge a batch of inserts, updates and deletes into a stored ledger."""
    apply_changes(ledger_table, changes)


@command("merge-ledgers")
def merge_ledgers(local_rows: DataFrame, central_ledger: CentralLedger) -> str:
    """Upsert rows with warehouse-local ids into a ledger with globally unique ids."""
    return f"{central_ledger.merge(local_rows)} rows added or changed"


@command("validate")
def validate_ledger(
    source: LedgerSource,
    sites: DataFrame,
    price_list: DataFrame,
    folder: str,
    period: Period | None = None,
) -> DataFrame:
    """Split a ledger into valid and quarantined rows, and count the violations of each rule."""
    quarantined_df = validate(
        read_once(source, LedgerFilter(period)), sites, price_list, folder
    ).quarantined
    return (
        quarantined_df.select(F.explode("reasons").alias("rule"))
        .groupBy("rule")
        .count()
    )


@command("refresh")
def refresh_summary(opening: DataFrame, changes: DataFrame, state: Folder) -> DataFrame:
    """Incrementally update a stored summary from a batch of changes."""
    return IncrementalSummary(state, opening).apply(changes)


@command("stream-visits")
def stream_visits(
    job: str, visits: DataFrame, state: Folder, every: str | None = None
) -> DataFrame:
    """Run the selected streaming job on website visits."""
    return _run_streaming_job(VISIT_JOBS[job](state.spark, state), visits, every)


@command("publish-hours")
def publish_hours(state: Folder, visit_stats: VisitStats) -> DataFrame:
    """Publish new hourly windows from the closed-hours job's folder to the visit statistics table."""
    return publish_closed_hours(
        ClosedHoursJob(state.spark, state).read(),
        visit_stats,
        get_quarantine_table(state),
    )


@command("stream-hours")
def stream_hours(
    visits: DataFrame, visit_stats: VisitStats, state: Folder, every: str | None = None
) -> DataFrame:
    """Append each hourly window of the visit stream to the visit statistics table when it closes."""
    return _run_streaming_job(PublishedHoursJob(visit_stats, state), visits, every)


@command("stream-upload")
def stream_upload(
    feed: DataFrame, lake: Lake, state: Folder, every: str | None = None
) -> DataFrame:
    """Stream inserts from the change feed into the lake."""
    return _run_streaming_job(ContinuousUploadJob(lake, state), feed, every)


@command("stream-lake")
def stream_lake(lake: Lake, state: Folder, every: str | None = None) -> DataFrame:
    """Consolidate files as they land in the lake."""
    return _run_streaming_job(
        LakeConsolidationJob(lake, state), read_tick_stream(state.spark), every
    )


@command("stream-summary")
def stream_summary(
    opening: DataFrame, feed: DataFrame, state: Folder, every: str | None = None
) -> DataFrame:
    """Continuously update a stored summary from the change feed."""
    return _run_streaming_job(
        ChangeFeedJob(IncrementalSummary(state, opening)), feed, every
    )


@command("stream-on-hand")
def stream_on_hand(
    sites: DataFrame, feed: DataFrame, state: Folder, every: str | None = None
) -> DataFrame:
    """Continuously update stock on hand per warehouse and item from the change feed."""
    return _run_streaming_job(
        ChangeFeedJob(IncrementalStockOnHand(state, sites)), feed, every
    )


@command("queries")
def list_queries() -> list[str]:
    """List the named queries, with their parameters."""
    return [catalog.describe_query(name) for name in catalog.QUERIES]


@command("run")
def run_query(
    query: str, data_dir: Folder, parameters: dict | None = None
) -> DataFrame:
    """Run a named query over a folder of exported tables."""
    return catalog.run(query, data_dir.spark, data_dir.path, parameters or {})


def _resolve_source(
    source: LedgerSource | None,
    sites: DataFrame | None,
    sources: Mapping[str, LedgerSource] | None,
    at_once: int,
) -> LedgerSource | Sites:
    if source is not None and sites is None and sources is None:
        return source
    if source is None and sites is not None and sources is not None:
        return Sites(
            sites.withColumn("source", F.col("warehouse_id")), sources, at_once
        )
    raise StockError("give either --source, or both --sites and --sources")


def _raise_on_failed_sites(result: Upload) -> None:
    if isinstance(result, Gathering) and result.failed_sites:
        result.report().filter(F.col("status") == "failed").show(
            result.failed_sites, truncate=False
        )
        raise StockError(
            f"{result.failed_sites} sites failed; the others were uploaded as {result.name}"
        )


def _run_streaming_job(
    job: StreamJob, stream_df: DataFrame, every: str | None
) -> DataFrame:
    job.run(stream_df, every)
    return job.read()
