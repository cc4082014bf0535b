"""Jobs on a stored ledger: loading text files, merging changes and validating."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stocktide.errors import TotalsMismatchError
from stocktide.operators.changes import FORGET, get_latest_changes
from stocktide.operators.lines import FIELDS, LOADED, parse_lines
from stocktide.operators.quality import with_rule_violations
from stocktide.scratch import materialize
from stocktide.session import settings
from stocktide.sources import merge
from stocktide.sources.audit import AuditTrail
from stocktide.sources.folders import Location, generate_unique_name
from stocktide.sources.jdbc import JdbcLedger
from stocktide.sources.table import Table


@dataclass(frozen=True)
class LineLoadResult:
    """The output of a load, read back from storage: new ledger rows, their source lines, and rejected lines."""

    rows: DataFrame
    origins: DataFrame
    rejected: DataFrame

    def per_line(self) -> DataFrame:
        """Return each line's status and ledger fields. The fields are null for rejected lines."""
        loaded_df = self.origins.join(self.rows, "id").select(
            "line_id", F.lit(LOADED).alias("status"), *FIELDS
        )
        rejected_df = self.rejected.select("line_id", F.col("reason").alias("status"))
        return loaded_df.unionByName(rejected_df, allowMissingColumns=True)


@dataclass(frozen=True)
class ValidationResult:
    """Valid and quarantined ledger rows, read back from storage. `reasons` lists a quarantined row's violations."""

    sound: DataFrame
    quarantined: DataFrame


def read_lines(spark: SparkSession, path: Location) -> DataFrame:
    """Read the text files under a path recursively, assigning line ids that increase within each file."""
    return spark.read.text(str(path), recursiveFileLookup=True).select(
        F.monotonically_increasing_id().alias("line_id"),
        F.col("_metadata.file_path").alias("file_name"),
        F.col("value").alias("line_text"),
    )


def load_lines(
    lines_df: DataFrame, ledger: Table, audit: AuditTrail | None = None
) -> LineLoadResult:
    """Append valid lines to a ledger table and quarantine the rest, by default in the table's own audit trail.

    New ids are assigned in line order, so a correction later in a file takes precedence.
    """
    run_name = generate_unique_name("lines")
    snapshot = ledger.snapshot()
    audit = audit or AuditTrail(ledger.spark, ledger.folder / "_audit")
    with audit.run(run_name):
        valid_df, rejected_df = _validate_and_quarantine_lines(
            lines_df, snapshot.new_id(), audit, run_name
        )
        lineage_df = audit.keep(
            "loaded_lines", run_name, valid_df.select("id", "file_name", "line_id")
        )
        return LineLoadResult(
            snapshot.commit(valid_df).last_written(), lineage_df, rejected_df
        )


def insert_lines(
    lines_df: DataFrame, ledger: JdbcLedger, audit: AuditTrail
) -> DataFrame:
    """Like `load_lines`, for a JDBC ledger with database-generated ids. Return each `line_id` with its `status`."""
    run_name = generate_unique_name("lines")
    with audit.run(run_name):
        valid_df, rejected_df = _validate_and_quarantine_lines(
            lines_df, F.lit(None).cast("long"), audit, run_name
        )
        ledger.append(valid_df.orderBy("line_id"))
    return valid_df.select("line_id", "status").union(
        rejected_df.select("line_id", "reason")
    )


def apply_changes(ledger: Table, changes_df: DataFrame) -> None:
    """Atomically merge a batch of inserts, updates and deletes, rewriting only the affected date partitions.

    For each id, only the batch's highest `change_id` is applied, so reapplying a batch is idempotent.
    """
    snapshot = ledger.snapshot(must_exist=True)
    is_delete = F.col("weight") == FORGET
    merge.upsert(
        snapshot,
        get_latest_changes(changes_df),
        ["id"],
        delete_when=is_delete,
        keys_can_move=True,
    )


def validate(
    ledger_df: DataFrame,
    sites_df: DataFrame,
    price_list_df: DataFrame,
    output_path: Location,
) -> ValidationResult:
    """Validate the ledger and write it in one pass to `verdict=sound` and `verdict=quarantined` in a new directory."""
    verdict = F.when(F.size("reasons") == 0, "sound").otherwise("quarantined")
    checked_df = with_rule_violations(ledger_df, sites_df, price_list_df).withColumn(
        "verdict", verdict
    )
    # Concurrent output writers let each task skip sorting its rows by the partition column.
    with settings(
        ledger_df.sparkSession, {"spark.sql.maxConcurrentOutputFileWriters": "3"}
    ):
        checked_df.write.partitionBy("verdict").parquet(str(output_path))
    written_df = ledger_df.sparkSession.read.schema(checked_df.schema).parquet(
        str(output_path)
    )
    if (actual := written_df.count()) != (expected := ledger_df.count()):
        raise TotalsMismatchError(
            f"{expected} rows were checked but {actual} written; is a site or item listed twice?"
        )
    is_valid = F.col("verdict") == "sound"
    return ValidationResult(
        written_df.filter(is_valid).select(*ledger_df.columns),
        written_df.filter(~is_valid).drop("verdict"),
    )


def _validate_and_quarantine_lines(
    lines_df: DataFrame, new_id: Column, audit: AuditTrail, run_name: str
) -> tuple[DataFrame, DataFrame]:
    """Return the valid lines as ledger rows, and the quarantined lines. Raise unless they sum to the input count."""
    is_loaded = F.col("status") == LOADED
    derived_columns = {
        "id": new_id,
        "line_text": F.when(~is_loaded, F.col("line_text")),
    }
    parsed_df = materialize(
        parse_lines(lines_df.orderBy("line_id")).withColumns(derived_columns)
    )
    invalid_df = parsed_df.filter(~is_loaded).select(
        *lines_df.columns, F.col("status").alias("reason")
    )
    valid_df = parsed_df.filter(is_loaded)
    rejected_df = audit.keep("rejected_lines", run_name, invalid_df)
    if (actual := valid_df.count() + rejected_df.count()) != (
        expected := lines_df.count()
    ):
        raise TotalsMismatchError(
            f"{actual} of {expected} lines are accounted for; is a file still being written?"
        )
    return valid_df, rejected_df
