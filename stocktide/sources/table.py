"""A versioned Parquet table with atomic commits.

Plain Parquet cannot replace several partitions atomically. Each commit therefore writes to new folders,
`data/<write_id>/part=<value>/`, and then creates the next numbered manifest in `versions/`, which lists
the folders that make up the table. Readers always see a consistent snapshot, an interrupted job leaves
only orphan files, and nothing is ever overwritten or deleted.
"""

from __future__ import annotations

import logging
from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass, field, replace
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from stocktide.errors import ConcurrentModificationError, StoreNotFoundError
from stocktide.period import Period
from stocktide.sources.folders import (
    Folder,
    Location,
    JsonRecordLog,
    generate_unique_name,
)
from stocktide.sources.parquet import (
    cluster_by,
    conform_to_schema,
    copy_partitions,
    read_folders,
    write_partitions,
)

log = logging.getLogger(__name__)

PARTITION_COLUMN = "part"
# A partition with more writes than this is worth compacting into larger files.
MAX_WRITES_PER_PART = 32


def hash_bucket(
    keys: Sequence[str], num_buckets: int, day: Column | None = None
) -> Column:
    """Return a partition expression that hashes `keys` into buckets, within each day if `day` is given."""
    bucket = F.pmod(F.xxhash64(*keys), F.lit(num_buckets))
    return bucket if day is None else F.concat_ws("_", day, bucket)


class Table:
    """A table with a fixed `schema`, partitioned so that a commit rewrites only the affected partitions.

    `partition_expr` computes a row's partition and must have low cardinality, such as a date or bucket number.
    A `numbered` table replaces each null `id` with a generated one, greater than any id it has ever held.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: Location,
        schema: StructType,
        partition_expr: Column,
        numbered: bool = False,
    ):
        self.spark = spark
        self.folder = Folder(spark, path)
        self.schema = schema
        self.part = F.coalesce(partition_expr.cast("string"), F.lit("none"))
        self.numbered = numbered

    def exists(self) -> bool:
        return _version_log(self.folder).has(1)

    def create(self) -> None:
        """Create an empty table if it does not exist."""
        if not self.exists():
            replace(self.snapshot(), version=1).publish()

    def read(self) -> DataFrame:
        return self.snapshot().read()

    def append(self, df: DataFrame) -> None:
        self.snapshot().commit(df)

    def snapshot(self, must_exist: bool = False) -> Snapshot:
        """Return the latest snapshot. A missing table is treated as empty unless `must_exist` is set."""
        version, manifest = _version_log(self.folder).newest()
        if not version:
            if must_exist:
                raise StoreNotFoundError(f"there is no table at {self.folder}")
            if any(
                name.endswith(".parquet") or "=" in name for name in self.folder.names()
            ):
                raise StoreNotFoundError(
                    f"{self.folder} holds plain Parquet files, which a table there would hide"
                )
            return Snapshot(self)
        if (stored_schema := manifest.pop("schema")) != self.schema.simpleString():
            raise ValueError(
                f"{self.folder} holds another kind of table: {stored_schema}"
            )
        return Snapshot(self, version, **manifest)


@dataclass(frozen=True)
class Snapshot:
    """One version of a table. `parts` maps each partition to the ids of the writes that hold its rows."""

    table: Table
    version: int = 0
    parts: Mapping[str, list[str]] = field(default_factory=dict)
    last_write: str | None = None
    last_id: int = 0
    notes: Mapping[str, Any] = field(default_factory=dict)

    def days_in(self, period: Period | None) -> list[str]:
        """Return the partitions of a date-partitioned table within `period`, or all of them if it is None."""
        return [
            day
            for day in self.parts
            if period is None or str(period.first) <= day <= str(period.last)
        ]

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read the given partitions, or all by default. Other partitions' folders are not accessed."""
        selected = self.parts if partitions is None else set(partitions)
        return self._read(
            [
                (write_id, partition)
                for partition in sorted(selected)
                for write_id in self.parts.get(partition, ())
            ]
        )

    def last_written(self) -> DataFrame:
        """Read the rows written by this version's commit."""
        write_id = self.last_write
        return self._read(
            [
                (write_id, partition)
                for partition, write_ids in self.parts.items()
                if write_id in write_ids
            ]
        )

    def new_id(self) -> Column:
        """Return an expression that generates unused ids, monotonically increasing but not consecutive.

        Use it only in the write stage: before a shuffle, a retried task could assign different ids.
        """
        return F.monotonically_increasing_id() + F.lit(self.last_id + 1)

    def commit(
        self,
        df: DataFrame,
        replacing: Collection[str] = (),
        notes: Mapping[str, Any] | None = None,
        copying: DataFrame | None = None,
    ) -> Snapshot:
        """Atomically drop the partitions in `replacing`, add `df`, and merge `notes` into the table metadata.

        `copying` holds extra rows read directly from the table's files. They are already clustered and skip the shuffle.
        Raises `ConcurrentModificationError` if this is no longer the latest version.
        """
        staged = replace(
            self.stage(df, replacing, copying), notes={**self.notes, **(notes or {})}
        )
        if self.table.numbered:
            max_id = (
                staged.last_written()
                .agg(F.greatest(F.max("id"), F.lit(self.last_id)))
                .first()[0]
            )
            staged = replace(staged, last_id=max_id)
        return staged.publish()

    def scattered_parts(self) -> set[str]:
        return {
            partition
            for partition, write_ids in self.parts.items()
            if len(write_ids) > MAX_WRITES_PER_PART
        }

    def tidy(self, busy: Collection[str] = ()) -> Snapshot:
        """Compact partitions fragmented by many appends, except those in `busy`, which are still being written."""
        fragmented = self.scattered_parts() - set(busy)
        if not fragmented:
            return self
        return replace(
            self.stage(self.read(fragmented), fragmented), last_write=None
        ).publish()

    def publish(self) -> Snapshot:
        """Write the manifest that makes this snapshot the table's latest version."""
        manifest = {
            "schema": self.table.schema.simpleString(),
            "parts": dict(sorted(self.parts.items())),
            "last_write": self.last_write,
            "last_id": self.last_id,
            "notes": self.notes,
        }
        try:
            _version_log(self.table.folder).write(self.version, manifest)
        except FileExistsError as error:
            raise ConcurrentModificationError(
                f"{self.table.folder} was changed by another job"
            ) from error
        log.info("%s is at version %d", self.table.folder, self.version)
        return self

    def stage(
        self,
        df: DataFrame,
        replacing: Collection[str] = (),
        copying: DataFrame | None = None,
    ) -> Snapshot:
        """Write the rows to new folders and return the next snapshot without publishing it."""
        table = self.table
        write_id = generate_unique_name("write")
        target = table.folder / "data" / write_id
        clustered_df = cluster_by(
            conform_to_schema(df, table.schema).withColumn(
                PARTITION_COLUMN, table.part
            ),
            [PARTITION_COLUMN],
        )
        if table.numbered:
            clustered_df = clustered_df.withColumn(
                "id", F.coalesce("id", self.new_id())
            )
        write_partitions(
            clustered_df, target, [PARTITION_COLUMN], sort_by=table.schema.names[0]
        )
        if copying is not None:
            copy_partitions(
                conform_to_schema(copying, table.schema).withColumn(
                    PARTITION_COLUMN, table.part
                ),
                target,
                [PARTITION_COLUMN],
            )
        partitions = {
            partition: write_ids
            for partition, write_ids in self.parts.items()
            if partition not in replacing
        }
        for partition in map(
            _parse_partition_value, target.children(f"{PARTITION_COLUMN}=")
        ):
            partitions[partition] = [*partitions.get(partition, ()), write_id]
        return replace(
            self, version=self.version + 1, parts=partitions, last_write=write_id
        )

    def _read(self, write_partition_pairs: list[tuple[str, str]]) -> DataFrame:
        folders = [
            _data_folder(self.table.folder, write_id, partition)
            for write_id, partition in write_partition_pairs
        ]
        return read_folders(self.table.spark, self.table.schema, folders)


def read_table(table_folder: Folder) -> DataFrame:
    """Read the latest version of any table, using the schema stored in its manifest."""
    version, manifest = _version_log(table_folder).newest()
    if not version:
        raise StoreNotFoundError(f"there is no table at {table_folder}")
    folders = [
        _data_folder(table_folder, write_id, partition)
        for partition, write_ids in manifest["parts"].items()
        for write_id in write_ids
    ]
    return read_folders(
        table_folder.spark, StructType.fromDDL(manifest["schema"]), folders
    )


def read_table_metadata(table_folder: Folder) -> Mapping[str, Any]:
    """Return the metadata (`notes`) of the latest version, or an empty mapping if the table does not exist."""
    return _version_log(table_folder).newest()[1].get("notes", {})


def find_superseded_folders(table_folder: Folder) -> list[Folder]:
    """Return the data folders that the latest version does not reference. New readers do not need them."""
    partitions = _version_log(table_folder).newest()[1].get("parts", {})
    return [
        folder
        for write_folder in (table_folder / "data").children("write-")
        for folder in write_folder.children()
        if write_folder.name not in partitions.get(_parse_partition_value(folder), ())
    ]


def _version_log(table_folder: Folder) -> JsonRecordLog:
    return JsonRecordLog(table_folder / "versions")


def _data_folder(table_folder: Folder, write_id: str, partition: str) -> Folder:
    return table_folder / "data" / write_id / f"{PARTITION_COLUMN}={partition}"


def _parse_partition_value(folder: Folder) -> str:
    return folder.name.removeprefix(f"{PARTITION_COLUMN}=")
