"""Audit trail for rows that jobs exclude and for run metadata."""

import logging
from collections.abc import Iterator
from contextlib import contextmanager
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from stocktide.errors import summarize_error
from stocktide.sources.folders import Folder, Location

log = logging.getLogger(__name__)

RUNS = "runs"

RunMetadata = dict[str, Any]


def build_outcome_metadata(failed_sites: int) -> RunMetadata:
    """Return failure metadata for a run that continued after site failures, or an empty dict if none failed."""
    return {"status": "failed", "failed_sites": failed_sites} if failed_sites else {}


class AuditTrail:
    """Stores each run's rows as Parquet in `<kind>/run=<name>/` and its metadata in `<kind>/<name>.json`."""

    def __init__(self, spark: SparkSession, path: Location):
        self.spark = spark
        self.folder = Folder(spark, path)

    def keep(self, kind: str, run_name: str, df: DataFrame) -> DataFrame:
        """Write audit rows for a run and return a DataFrame backed by the written files."""
        path = (self.folder / kind / f"run={run_name}").path
        df.write.parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def has(self, kind: str) -> bool:
        """Return whether any run has written audit data of this kind."""
        return (self.folder / kind).exists()

    def rows(self, kind: str, run_name: str | None = None) -> DataFrame:
        """Read the audit rows for one run, or for all runs with an added `run` column."""
        folder = (
            self.folder / kind
            if run_name is None
            else self.folder / kind / f"run={run_name}"
        )
        return self.spark.read.parquet(folder.path)

    def note(self, kind: str, run_name: str, metadata: RunMetadata) -> None:
        """Write a run's metadata as JSON."""
        (self.folder / kind).write_json(f"{run_name}.json", metadata)

    def notes(self, kind: str, prefix: str = "") -> dict[str, RunMetadata]:
        """Return the metadata of runs whose name starts with `prefix`, keyed by run name."""
        folder = self.folder / kind
        file_names = (name for name in folder.json_names() if name.startswith(prefix))
        return {
            name.removesuffix(".json"): folder.read_json(name) for name in file_names
        }

    @contextmanager
    def run(self, run_name: str) -> Iterator[RunMetadata]:
        """Record the `with` block's `status` and any metadata it adds. Exceptions are recorded and re-raised."""
        metadata: RunMetadata = {"status": "succeeded"}
        try:
            yield metadata
        except BaseException as error:
            metadata.update(status="failed", error=summarize_error(error))
            raise
        finally:
            self.note(RUNS, run_name, metadata)
            log.info("run %s: %s", run_name, metadata)

    def runs(self) -> dict[str, RunMetadata]:
        """Return the outcome of every run, keyed by run name."""
        return self.notes(RUNS)
