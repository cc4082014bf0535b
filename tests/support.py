"""Helpers for building test data and comparing results."""

from contextlib import contextmanager
from datetime import datetime
from decimal import Decimal
from itertools import count, takewhile
from pathlib import Path
from unittest import mock
from uuid import uuid4

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema

from stocktide.period import Period
from stocktide.schemas import LEDGER, SITES
from stocktide.sources.exports import SCHEMAS, export_path
from stocktide.sources.ledger import ParquetLedger

JUNE = Period.parse("2021-06-01..2021-06-03")


def at(text: str) -> datetime:
    """Parse a string such as `06-01` or `06-01 10:30` as a datetime in 2021."""
    return datetime.fromisoformat(f"2021-{text}")


def report(
    id,
    day="06-01",
    warehouse="North",
    item="Bolt",
    opening=10,
    receipts=0,
    issues=0,
    price="1.00",
):
    return {
        "id": id,
        "stock_date": at(day),
        "warehouse_id": warehouse,
        "item_name": item,
        "opening_stock": opening,
        "receipts": receipts,
        "issues": issues,
        "unit_value": Decimal(price),
    }


def make_change_row(change_id, op, row):
    return {"change_id": change_id, "changed_at": at("06-07"), "op": op, **row}


def make_central_row(id, day="06-01", item="Bolt", stock=1):
    measures = {
        "total_rec": 1,
        "opening_stock": stock,
        "receipts": 0,
        "issues": 0,
        "closing_stock": stock,
    }
    return {
        "id": id,
        "stock_date": at(day),
        "item_name": item,
        **measures,
        "closing_value": Decimal(stock),
    }


def make_visit_row(
    id, event_time, action="browse", visitor=1, duration=1, received=None
):
    return {
        "visit_id": id,
        "visitor_id": visitor,
        "visited_at": event_time and at(event_time),
        "received_at": at(received or event_time),
        "last_action": action,
        "duration": duration,
    }


def make_arrow_table(schema, rows) -> pa.Table:
    return pa.Table.from_pylist(list(rows), to_arrow_schema(schema))


def make_df(spark, rows, schema=LEDGER) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(schema, rows), schema)


def make_large_ledger(spark, num_rows: int) -> DataFrame:
    """Generate a ledger of three days, ten items and as many warehouses as needed, unique by (date, warehouse, item)."""
    return spark.range(num_rows).selectExpr(
        "id",
        "timestamp_ntz '2021-05-28' + make_dt_interval(int(id % 3)) AS stock_date",
        "concat('Site ', id div 30) AS warehouse_id",
        "concat('Item ', id % 10) AS item_name",
        "int(id % 50) AS opening_stock",
        "int(id % 7) AS receipts",
        "int(id % 5) AS issues",
        "CAST(1.25 AS decimal(10, 2)) AS unit_value",
    )


def write_exports(folder: Path, **tables) -> str:
    """Write all export tables to `folder` and return its path. Omitted tables are written empty."""
    folder.mkdir(exist_ok=True)
    for name, schema in SCHEMAS.items():
        pq.write_table(
            _strip_time_zones(make_arrow_table(schema, tables.get(name, []))),
            export_path(folder, name),
        )
    return str(folder)


def make_parquet_ledger(spark, folder: Path, rows) -> ParquetLedger:
    path = folder / f"ledger-{uuid4().hex}.parquet"
    pq.write_table(make_arrow_table(LEDGER, rows), path)
    return ParquetLedger(spark, path)


def values(df: DataFrame, *columns) -> list:
    """Collect sorted results: scalars if exactly one column is given, otherwise tuples."""
    sorted_rows = sorted(
        map(tuple, df.select(*columns or df.columns).collect()), key=_nulls_first_key
    )
    return [row[0] for row in sorted_rows] if len(columns) == 1 else sorted_rows


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def collect_stage_metrics(spark, action) -> list:
    """Run `action` and return the metrics of the Spark stages it triggers."""
    spark_context = spark._jsc.sc()

    def iter_stages():
        spark_context.listenerBus().waitUntilEmpty()
        no_quantiles = spark.sparkContext._gateway.new_array(spark._jvm.double, 0)
        stages = spark_context.statusStore().stageList(
            None, False, False, no_quantiles, None
        )
        return (stages.apply(i) for i in range(stages.size()))

    last_stage_id = next((stage.stageId() for stage in iter_stages()), -1)
    action()
    return list(takewhile(lambda stage: stage.stageId() > last_stage_id, iter_stages()))


def count_shuffled_rows(spark, action) -> int:
    stages = collect_stage_metrics(spark, action)
    assert stages
    return sum(stage.shuffleWriteRecords() for stage in stages)


def get_data_file_mtimes(folder) -> dict[str, int]:
    """Return the modification time of each file visible to a plain Parquet reader, keyed by relative path."""
    mtimes = {
        path.relative_to(folder): path.stat().st_mtime_ns
        for path in Path(folder).rglob("*.parquet")
    }
    return {
        str(path): mtime
        for path, mtime in mtimes.items()
        if not path.parts[0].startswith("_")
    }


class SimulatedCrash(Exception):
    """Raised to simulate a job being killed."""


@contextmanager
def stopping_at(owner, method: str, call: int = 1):
    """Patch a method so that invocation number `call` raises `SimulatedCrash` instead of running."""
    original_method = getattr(owner, method)
    call_counter = count(1)

    def crash_or_call(*args, **kwargs):
        if next(call_counter) == call:
            raise SimulatedCrash
        return original_method(*args, **kwargs)

    with mock.patch.object(owner, method, crash_or_call):
        yield


def simulate_executor_loss(spark) -> None:
    """Simulate executor loss by dropping all cached blocks and shuffle output."""
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    for rdd_id in spark._jsc.getPersistentRDDs():
        spark_env.blockManager().master().removeRdd(rdd_id, True)


def connect_duckdb(data_dir, **dataframes: DataFrame):
    """Open a DuckDB connection with the exports registered as views and any given DataFrames as tables."""
    connection = duckdb.connect()
    for table_path in Path(data_dir).glob("*.parquet"):
        connection.execute(f"CREATE VIEW {table_path.stem} AS FROM '{table_path}'")
    for name, df in dataframes.items():
        connection.register(name, _strip_time_zones(df.toArrow()))
    return connection


def assert_matches_sql(result_df: DataFrame, sql: str, data_dir) -> None:
    """Assert that the schema and rows match the DuckDB query. Doubles use a tolerance; other types must match exactly."""
    connection = connect_duckdb(data_dir, found=result_df)
    connection.execute(f"CREATE TABLE expected AS {sql}")
    double_columns = [
        name for name, data_type in result_df.dtypes if data_type == "double"
    ]
    exact_columns = ", ".join(
        name for name in result_df.columns if name not in double_columns
    )

    def query_both_tables(query: str) -> list:
        return [
            connection.execute(query.format(table)).fetchall()
            for table in ("found", "expected")
        ]

    actual, expected = query_both_tables(
        "SELECT column_name, column_type FROM (DESCRIBE {})"
    )
    assert actual == expected
    actual, expected = query_both_tables(
        f"SELECT {exact_columns} FROM {{}} ORDER BY {exact_columns}"
    )
    assert actual == expected
    for name in double_columns:
        actual, expected = query_both_tables(
            f"SELECT coalesce({name}, 'nan') FROM {{}} ORDER BY {exact_columns}"
        )
        assert [row[0] for row in actual] == pytest.approx(
            [row[0] for row in expected], rel=1e-12, nan_ok=True
        )


def _strip_time_zones(table: pa.Table) -> pa.Table:
    naive_fields = [
        (
            field.with_type(pa.timestamp("us"))
            if pa.types.is_timestamp(field.type)
            else field
        )
        for field in table.schema
    ]
    return table.cast(pa.schema(naive_fields))


def _nulls_first_key(row: tuple) -> list:
    return [(value is not None, value) for value in row]
