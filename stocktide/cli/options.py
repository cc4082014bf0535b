"""CLI option definitions, including how each raw value is parsed and resolved to a command argument."""

import json
from collections.abc import Callable, Collection
from dataclasses import dataclass
from datetime import date
from functools import cache
from pathlib import Path
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from stocktide import schemas
from stocktide.jobs import publish, upload
from stocktide.jobs.central_ledger import CentralLedger
from stocktide.jobs.ledger import read_lines
from stocktide.jobs.query import LAKE_VIEW
from stocktide.period import Period
from stocktide.plans.catalog import QUERIES
from stocktide.sources.archive import Archive
from stocktide.sources.audit import AuditTrail
from stocktide.sources.folders import Folder
from stocktide.sources.foreign_lake import ForeignLake
from stocktide.sources.lake import Lake
from stocktide.sources.ledger import LedgerSource, ledger_at, ledger_table
from stocktide.sources.locations import LocationResolver
from stocktide.streaming.sources import open_stream
from stocktide.streaming.visits import (
    AbandonedCartsJob,
    ClosedHoursJob,
    LongVisitsJob,
    RunningHoursJob,
)

Opener = Callable[[LocationResolver, str], Any]

VISIT_JOBS = {
    "closed-hours": ClosedHoursJob,
    "running-hours": RunningHoursJob,
    "abandoned-carts": AbandonedCartsJob,
    "long-visits": LongVisitsJob,
}


@dataclass(frozen=True)
class Option:
    """A CLI option. `parse` validates it before Spark starts; `open` resolves a location to a store or DataFrame."""

    help: str
    open: Opener | None = None
    parse: Callable[[str], Any] = str
    choices: Collection[str] | None = None
    several: bool = False
    flag: str | None = None


def json_file(path: str) -> Any:
    return json.loads(Path(path).read_text())


def _make_spark_opener(opener: Callable[..., Any], *args: Any) -> Opener:
    return lambda locations, location: opener(locations.spark, location, *args)


def _make_parquet_opener(
    schema: StructType,
) -> Callable[[LocationResolver, str], DataFrame]:
    return lambda locations, path: locations.spark.read.schema(schema).parquet(path)


def _load_sources(locations: LocationResolver, path: str) -> dict[str, LedgerSource]:
    """Map warehouses to ledger sources. Warehouses at the same location share a source so it is read only once."""
    get_source = cache(locations.source)
    return {
        warehouse: get_source(location)
        for warehouse, location in json_file(path).items()
    }


# Keyed by command parameter name, which is also the flag name unless `flag` overrides it.
OPTIONS = {
    "source": Option(
        "the ledger to read: a path or a JDBC URL", LocationResolver.source
    ),
    "sources": Option(
        "JSON file that maps each warehouse id to its ledger's path or JDBC URL",
        _load_sources,
    ),
    "ledger": Option(
        "the ledger to write: a folder or a JDBC URL", LocationResolver.ledger
    ),
    "ledger_table": Option(
        "the folder of a stored ledger", _make_spark_opener(ledger_table)
    ),
    "opening": Option(
        "path of the ledger as it was when the change feed began",
        _make_spark_opener(ledger_at),
    ),
    "lake": Option("the lake's folder", _make_spark_opener(Lake)),
    "old_lake": Option(
        "the folder of a lake that another program wrote",
        _make_spark_opener(ForeignLake),
    ),
    "central_ledger": Option(
        "the folder of the ledger with enterprise-wide ids",
        _make_spark_opener(CentralLedger),
    ),
    "local_rows": Option(
        "Parquet rows with a row_no and their warehouse's local_id",
        _make_parquet_opener(schemas.LOCAL_ROWS),
    ),
    "audit": Option(
        "a folder for rejected rows and the run's record",
        _make_spark_opener(AuditTrail),
    ),
    "archive": Option("the archive's folder", _make_spark_opener(Archive)),
    "central": Option(
        "the central table: a folder or a JDBC URL", LocationResolver.central
    ),
    "visit_stats": Option(
        "the visit statistics table: a folder or a JDBC URL",
        LocationResolver.visit_stats,
    ),
    "table": Option("the folder of any stored table", _make_spark_opener(Folder)),
    "state": Option(
        "the job's own folder, for its tables and saved progress",
        _make_spark_opener(Folder),
    ),
    "sites": Option("Parquet list of the sites", _make_parquet_opener(schemas.SITES)),
    "price_list": Option(
        "Parquet list of the items", _make_parquet_opener(schemas.PRICE_LIST)
    ),
    "changes": Option(
        "Parquet batch of changes", _make_parquet_opener(schemas.CHANGES)
    ),
    "files": Option(
        "folder of tab-separated text files", _make_spark_opener(read_lines)
    ),
    "feed": Option(
        "where changes land: a folder, or kafka://SERVERS/TOPIC",
        _make_spark_opener(open_stream, schemas.CHANGES),
    ),
    "visits": Option(
        "where visits land: a folder, or kafka://SERVERS/TOPIC",
        _make_spark_opener(open_stream, schemas.VISITS),
    ),
    "data_dir": Option("folder of exported tables", _make_spark_opener(Folder)),
    "folder": Option("a new folder for the checked rows"),
    "period": Option("a day, or FIRST..LAST with both included", parse=Period.parse),
    "before": Option("the first date that stays in the lake", parse=date.fromisoformat),
    "open_from": Option(
        "the first date that may be published anew", parse=date.fromisoformat
    ),
    "warehouses": Option("exact warehouse ids", several=True),
    "mode": Option("append, replace or upsert", choices=publish.MODES),
    "upload_mode": Option("append or replace", choices=upload.MODES, flag="mode"),
    "name": Option("run again under the same name to resume"),
    "at_once": Option("how many ledgers to read at the same time", parse=int),
    "text": Option(f"SQL over the view '{LAKE_VIEW}'"),
    "parameters": Option(
        "JSON object with a value for each parameter", parse=json.loads
    ),
    "job": Option(", ".join(VISIT_JOBS), choices=VISIT_JOBS),
    "every": Option("batch interval such as '1 minute'; without it, catch up and stop"),
    "query": Option("a name that the 'queries' command lists", choices=QUERIES),
}
