"""The lake: ledger rows as plain Parquet in `stock_date=<day>/warehouse_id=<id>/` folders.

Every change is a load. A load is written and checked in a staging folder that mirrors the lake.
Then a small record of it is created, which is the moment it counts, and its folders are moved in.
A stop before the record leaves the lake as it was; after it, `recover` finishes the moves.
Folders that a load replaces are not deleted: they stay under `_retired/<load>/`, itself a lake.
Finished loads are numbered in a log, from which jobs learn what has changed since they last looked.

The lake takes one writer at a time and needs a file system with atomic renames.
"""

import logging
import re
from collections.abc import Collection, Container, Iterator, Sequence
from contextlib import contextmanager
from datetime import date
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stocktide.errors import (
    ConcurrentModificationError,
    StoreNotFoundError,
    IncompleteLoadError,
)
from stocktide.functions.text import is_blank
from stocktide.schemas import LAKE, LAKE_AS_STORED, LAKE_PARTITION_COLUMNS
from stocktide.sources.audit import AuditTrail
from stocktide.sources.folders import (
    Folder,
    Location,
    RemovableFolder,
    JsonRecordLog,
    run_in_parallel,
    generate_unique_name,
)
from stocktide.sources.parquet import (
    cluster_by,
    conform_to_schema,
    read_folders,
    write_partitions,
)

log = logging.getLogger(__name__)

DATE_PREFIX = "stock_date="
WAREHOUSE_PREFIX = "warehouse_id="

# Spark's placeholder for a null partition value, and the suffix that makes its readers skip a folder.
NULL_PARTITION_VALUE = "__HIVE_DEFAULT_PARTITION__"
IN_PROGRESS_SUFFIX = "._COPYING_"
# This many code points fit in a 255-byte file name regardless of encoding or escaping.
MAX_WAREHOUSE_ID_LENGTH = 60
# Spark includes the same UUID in the name of every file produced by a single write.
WRITE_ID_PATTERN = re.compile(r"[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}")

DateFilter = Container[date] | None


class LoadLogEntry(NamedTuple):
    """A completed load: the dates whose partitions it wrote or removed, and the write id in its file names."""

    name: str
    dates: frozenset[date]
    write_id: str | None


def invalid_warehouse_id_reason() -> Column:
    """Return the reason a warehouse id cannot round-trip as a partition value, or null if it is valid."""
    warehouse_id = F.col("warehouse_id")
    is_reserved = (warehouse_id == NULL_PARTITION_VALUE) | warehouse_id.endswith(
        IN_PROGRESS_SUFFIX
    )
    is_invalid_name = warehouse_id.contains("\x00") | (
        F.length(warehouse_id) > MAX_WAREHOUSE_ID_LENGTH
    )
    return F.when(is_blank("warehouse_id"), "blank_warehouse").when(
        is_reserved | is_invalid_name, "unfit_warehouse"
    )


def partition_path() -> Column:
    """Return the warehouse partition a row was read from, as a URL-encoded path relative to the lake root."""
    return F.substring_index(F.substring_index("_metadata.file_path", "/", -3), "/", 2)


class DatePartitionedStore:
    """Ledger rows partitioned by date and warehouse. `date_filter` is a period, a set of dates, or None for all."""

    def __init__(self, folder: Folder):
        self.spark = folder.spark
        self.folder = folder
        self.audit = AuditTrail(self.spark, folder / "_audit")

    def dates(self, date_filter: DateFilter = None) -> list[date]:
        """List the partition dates that match the filter."""
        partition_dates = (
            _parse_partition_date(folder.name)
            for folder in self.folder.children(DATE_PREFIX)
        )
        return [
            day for day in partition_dates if date_filter is None or day in date_filter
        ]

    def scan(self, date_filter: DateFilter = None) -> DataFrame:
        """Read rows in physical column order, pruning date partitions that do not match the filter."""
        folders = [self._date_folder(day) for day in self.dates(date_filter)]
        return read_folders(self.spark, LAKE_AS_STORED, folders, base=self.folder)

    def read(self, date_filter: DateFilter = None) -> DataFrame:
        """Read rows in the ledger's column order."""
        return self.scan(date_filter).select(*LAKE.names)

    def paths(
        self, date_filter: DateFilter, warehouses: Container[str] | None = None
    ) -> list[str]:
        """List partition paths relative to the lake root for the matching dates, optionally limited to `warehouses`."""
        folders = [self._date_folder(day) for day in self.dates(date_filter)]
        if warehouses is None:
            return [folder.name for folder in folders]
        return [
            f"{folder.name}/{name}"
            for folder in folders
            for name in folder.names()
            if unquote(name.removeprefix(WAREHOUSE_PREFIX)) in warehouses
        ]

    def read_added(self, loads: Sequence[LoadLogEntry]) -> DataFrame:
        """Read the files written by `loads` that still exist, listing only the affected date partitions."""
        write_loads = [load for load in loads if load.write_id]
        folders = [
            self._date_folder(day)
            for day in sorted(frozenset().union(*(load.dates for load in write_loads)))
        ]
        file_glob = "*{" + ",".join(load.write_id for load in write_loads) + "}*"
        existing_folders = [folder for folder in folders if folder.exists()]
        return read_folders(
            self.spark,
            LAKE_AS_STORED,
            existing_folders,
            base=self.folder,
            pathGlobFilter=file_glob,
        )

    def _date_folder(self, day: date) -> Folder:
        return self.folder / f"{DATE_PREFIX}{day}"


class StagedLoad(DatePartitionedStore):
    """An uncommitted load, not yet visible to readers of the lake."""

    def __init__(self, name: str, staging: Folder):
        super().__init__(staging)
        self.name = name
        self.write_id: str | None = None
        self.handovers: list[tuple[str, str]] = []

    def write(self, df: DataFrame) -> None:
        """Stage ledger rows, truncating `stock_date` to a date. All of the load's rows must be written in one call."""
        if self.write_id:
            raise ValueError(f"{self.name} has its rows already")
        non_null_date = F.coalesce(
            "stock_date", F.raise_error("a lake row needs a stock_date")
        )
        typed_df = conform_to_schema(df, LAKE).withColumn("stock_date", non_null_date)
        write_partitions(
            cluster_by(typed_df, LAKE_PARTITION_COLUMNS),
            self.folder,
            LAKE_PARTITION_COLUMNS,
            sort_by="id",
        )
        if date_folders := self.folder.children(DATE_PREFIX):
            self.write_id = WRITE_ID_PATTERN.search(
                date_folders[0].children()[0].names()[0]
            )[0]

    def keep(self, kind: str, df: DataFrame) -> DataFrame:
        """Stage audit rows, which are added to the lake's audit trail only if the load commits."""
        return self.audit.keep(kind, self.name, df)

    def hand_over(self, source: Folder, target: Folder) -> None:
        """Register files staged for another store. On commit, they are moved to `target` before any other step."""
        self.handovers.append((source.uri, target.uri))


class Lake(DatePartitionedStore):
    """The lake rooted at a path. Apart from date partitions, it contains only folders that Parquet readers ignore."""

    def __init__(self, spark: SparkSession, path: Location):
        super().__init__(Folder(spark, path))
        self._staging = self.folder / "_loads" / "staging"
        self._pending = self.folder / "_loads" / "pending"
        self._done = self.folder / "_loads" / "done"
        self._log = JsonRecordLog(self.folder / "_loads" / "log")
        self._retired = self.folder / "_retired"

    def create(self) -> None:
        """Create the lake's root folder if it does not exist."""
        self.folder.create()

    def open_for_writing(self) -> None:
        """Create the lake if needed and recover interrupted loads, so its partitions reflect all committed data."""
        self.create()
        self._require_lake()
        self.recover()

    def dates(self, date_filter: DateFilter = None) -> list[date]:
        self._require_lake()
        return super().dates(date_filter)

    def scan(self, date_filter: DateFilter = None) -> DataFrame:
        self._require_finished()
        return super().scan(date_filter)

    def loads_after(self, load_number: int) -> list[LoadLogEntry]:
        """Return the loads completed after `load_number`, in commit order."""
        records = map(self._log.read, range(load_number + 1, self.load_count() + 1))
        return [
            LoadLogEntry(
                r["name"], frozenset(map(date.fromisoformat, r["dates"])), r["write_id"]
            )
            for r in records
        ]

    def load_count(self) -> int:
        return self._log.count()

    def append(self, df: DataFrame) -> None:
        """Append rows as is. See `jobs.upload` for loads with quarantining and reporting."""
        with self.load(generate_unique_name("append")) as load:
            load.write(df)

    def has_load(self, name: str) -> bool:
        """Return whether a load with this name was committed. Reruns use this to skip completed work."""
        return any(
            (folder / f"{name}.json").exists() for folder in (self._pending, self._done)
        )

    @contextmanager
    def load(self, name: str, replacing: Collection[str] = ()) -> Iterator[StagedLoad]:
        """Yield a staged load and commit it on exit, unless the `with` block raises.

        Partitions in `replacing`, as returned by `paths`, are removed from the lake even if no new rows replace them.
        """
        if not re.fullmatch(r"[A-Za-z0-9][\w.-]*", name):
            raise ValueError(
                f"a load's name may hold letters, digits, '.', '_' and '-', not {name!r}"
            )
        self.open_for_writing()
        if self.has_load(name):
            raise ValueError(f"the lake already has a load named {name}")
        initial_load_count = self.load_count()
        staging = RemovableFolder(self._staging, name)
        load = StagedLoad(name, staging)
        yield load
        replaced_dates = {
            _parse_partition_date(path.partition("/")[0]) for path in replacing
        }
        concurrent_loads = self.loads_after(initial_load_count)
        if any(other.dates & replaced_dates for other in concurrent_loads):
            raise ConcurrentModificationError(
                f"dates that {name} replaces were changed while it was staged"
            )
        commit_record = {
            "number": initial_load_count + len(concurrent_loads) + 1,
            "logged": {
                "name": name,
                "dates": sorted(replaced_dates.union(load.dates())),
                "write_id": load.write_id,
            },
            "staging": staging.name,
            "retire": list(replacing),
            "hand_over": load.handovers,
        }
        self._pending.write_json(f"{name}.json", commit_record)
        self._finish(name)
        staging.remove()

    def recover(self) -> list[str]:
        """Complete loads that were committed but not fully moved into place, and return their names."""
        load_names = [
            file_name.removesuffix(".json") for file_name in self._pending.json_names()
        ]
        for name in load_names:
            self._finish(name)
        return load_names

    def leftovers(self) -> list[Folder]:
        """List retired folders and orphaned staging folders from interrupted loads, which readers do not need."""
        self._require_finished()
        return self._retired.children() + self._staging.children()

    def _require_lake(self) -> None:
        if not self.folder.exists():
            raise StoreNotFoundError(f"there is no lake at {self.folder}")
        if unexpected := [
            name
            for name in self.folder.names()
            if not name.startswith((DATE_PREFIX, "_", "."))
        ]:
            raise StoreNotFoundError(
                f"{self.folder} holds {unexpected[0]}, so it is no lake; a take-over can copy it into one"
            )

    def _require_finished(self) -> None:
        if pending := self._pending.json_names():
            raise IncompleteLoadError(
                f"{self.folder} is in the middle of {pending}: wait, or recover the lake"
            )

    def _finish(self, name: str) -> None:
        """Apply a committed load. Every step is idempotent."""

        def retire_partition(path: str) -> None:
            retired_folder = self._retired / name / path
            if not retired_folder.exists():
                (self.folder / path).move_to(retired_folder)

        commit_record = self._pending.read_json(f"{name}.json")
        for source, target in commit_record["hand_over"]:
            Folder(self.spark, source).merge_into(Folder(self.spark, target))
        run_in_parallel(retire_partition, commit_record["retire"])
        staging = self._staging / commit_record["staging"]
        staging.merge_into(self.folder)
        if remaining_count := staging.file_count():
            raise IncompleteLoadError(
                f"{remaining_count} files of {name} did not arrive in {self.folder}: recover the lake"
            )
        if not self._log.has(commit_record["number"]):
            self._log.write(commit_record["number"], commit_record["logged"])
        (self._pending / f"{name}.json").move_to(self._done / f"{name}.json")
        log.info(
            "load %s is in %s; it retired %d folders",
            name,
            self.folder,
            len(commit_record["retire"]),
        )


def _parse_partition_date(folder_name: str) -> date:
    return date.fromisoformat(folder_name.removeprefix(DATE_PREFIX))
