"""Archival of old date partitions, so that aggregating the lake does not scan the full history."""

from datetime import date

from stocktide.jobs.upload import require_equal_totals
from stocktide.operators.totals import compute_partition_totals
from stocktide.sources.archive import Archive
from stocktide.sources.folders import generate_unique_name
from stocktide.sources.lake import Lake

# Dataset in the lake's audit trail that holds the control totals of archived partitions.
ARCHIVED_TOTALS = "archived_totals"


def archive_before(lake: Lake, archive: Archive, cutoff: date) -> list[date]:
    """Move partitions dated before `cutoff` from the lake to the archive, and return their dates.

    The staged archive files are read back and verified first. A single commit then adds them to the archive and
    removes the dates from the lake, so an interrupted run never leaves a date in both stores or archives it twice.
    """
    lake.recover()
    expired_dates = [day for day in lake.dates() if day < cutoff]
    if expired_dates:
        with lake.load(
            generate_unique_name("retention"), replacing=lake.paths(expired_dates)
        ) as load:
            expired_df = lake.read(expired_dates)
            staged = archive.stage(expired_df)
            require_equal_totals(
                load.keep(ARCHIVED_TOTALS, compute_partition_totals(expired_df)),
                compute_partition_totals(staged.read()),
            )
            load.hand_over(staged.folder, archive.folder)
    return expired_dates
