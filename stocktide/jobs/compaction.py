"""Compact lake partitions that have accumulated small files from appends and duplicates from reruns."""

from collections.abc import Sequence
from dataclasses import asdict, astuple, dataclass
from datetime import date
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stocktide.period import Period
from stocktide.schemas import LAKE_PARTITION_COLUMNS
from stocktide.sources.folders import JsonRecordLog, generate_unique_name
from stocktide.sources.lake import Lake, partition_path

COMPACTION = "compaction"
SMALL_FILE_BYTES = 8 * 2**20


@dataclass(frozen=True)
class CompactionResult:
    """Counts of dates scanned and partitions rewritten, with row and file counts for those dates before and after."""

    dates: int = 0
    folders: int = 0
    rows_before: int = 0
    files_before: int = 0
    rows_after: int = 0
    files_after: int = 0


def compact(
    lake: Lake, period: Period | None = None, days_per_load: int = 7
) -> CompactionResult:
    """Compact small files and drop exact duplicate rows in a period, or in the whole lake.

    Differing rows that share an id are all kept, since the lake cannot tell which is newer. Only dates modified since
    they were last scanned are read, and only partitions that need it are rewritten. Each batch of `days_per_load`
    dates is committed separately, so readers can proceed between batches and a rerun skips completed ones.
    """
    lake.recover()
    progress_log = JsonRecordLog(lake.audit.folder / "compaction_progress")
    load_count = lake.load_count()
    pending_dates = _get_pending_dates(lake, progress_log.newest()[1])
    dates_to_compact = sorted(
        day for day in pending_dates if period is None or day in period
    )
    if not dates_to_compact:
        return CompactionResult()
    with lake.audit.run(generate_unique_name(COMPACTION)) as run_metadata:
        batch_results = []
        for days in (
            dates_to_compact[start : start + days_per_load]
            for start in range(0, len(dates_to_compact), days_per_load)
        ):
            batch_results.append(_compact_days(lake, days))
            pending_dates.difference_update(days)
            progress_log.write(
                progress_log.count() + 1,
                {"loads": load_count, "waiting": sorted(pending_dates)},
            )
        result = CompactionResult(
            *map(sum, zip(*map(astuple, batch_results), strict=True))
        )
        run_metadata.update(asdict(result))
    return result


def _get_pending_dates(lake: Lake, checkpoint: dict) -> set[date]:
    """Return the dates pending at the last checkpoint or modified by other loads since, or all on the first run."""
    if not checkpoint:
        return set(lake.dates())
    modified_dates = (
        load.dates
        for load in lake.loads_after(checkpoint["loads"])
        if not load.name.startswith(COMPACTION)
    )
    return set(
        lake.dates(
            set(map(date.fromisoformat, checkpoint["waiting"])).union(*modified_dates)
        )
    )


def _compact_days(lake: Lake, days: Sequence[date]) -> CompactionResult:
    df = lake.read(days)
    # Safe to collect: one row per warehouse and date, for only a few days.
    partitions = _get_partition_stats(df).collect()
    to_skip, to_compact = (
        [
            partition
            for partition in partitions
            if partition.is_untidy == needs_compaction
        ]
        for needs_compaction in (False, True)
    )
    rows_written = files_written = 0
    if to_compact:
        with lake.load(
            generate_unique_name(COMPACTION),
            replacing=[unquote(partition.path) for partition in to_compact],
        ) as load:
            load.write(
                df.filter(
                    _partition_key().isin([partition.key for partition in to_compact])
                ).distinct()
            )
            rows_written, files_written = (
                load.read()
                .agg(F.count("*"), F.count_distinct("_metadata.file_path"))
                .first()
            )
    return CompactionResult(
        dates=len(days),
        folders=len(to_compact),
        rows_before=sum(partition.rows for partition in partitions),
        files_before=sum(partition.files for partition in partitions),
        rows_after=sum(partition.rows for partition in to_skip) + rows_written,
        files_after=sum(partition.files for partition in to_skip) + files_written,
    )


def _get_partition_stats(df: DataFrame) -> DataFrame:
    """Return per-partition stats, reading only the ids. `is_untidy` flags duplicate ids or multiple small files."""
    is_first_row_in_file = F.col("_metadata.row_index") == 0
    has_small_files = (
        F.count_if(
            is_first_row_in_file & (F.col("_metadata.file_size") < SMALL_FILE_BYTES)
        )
        > 1
    )
    has_duplicates = F.count("*") > F.count_distinct("id")
    counts = F.count("*").alias("rows"), F.count_if(is_first_row_in_file).alias("files")
    return (
        df.groupBy(partition_path().alias("path"), *LAKE_PARTITION_COLUMNS)
        .agg(*counts, (has_duplicates | has_small_files).alias("is_untidy"))
        .select("path", _partition_key().alias("key"), "rows", "files", "is_untidy")
    )


def _partition_key() -> Column:
    """Build a key from the partition columns only, so that filtering on it allows partition pruning."""
    return F.concat_ws("/", *LAKE_PARTITION_COLUMNS)
