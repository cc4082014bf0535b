"""Ad hoc SQL over the lake."""

from collections.abc import Mapping
from typing import Any

from pyspark.sql import DataFrame

from stocktide.period import Period
from stocktide.sources.lake import Lake

LAKE_VIEW = "lake"


def query_lake(
    lake: Lake,
    sql: str,
    parameters: Mapping[str, Any] | None = None,
    period: Period | None = None,
    view_name: str = LAKE_VIEW,
) -> DataFrame:
    """Register the lake, or one period of it, as a temporary view and run SQL with `:name` parameters against it."""
    lake.read(period).createOrReplaceTempView(view_name)
    return lake.spark.sql(sql, args=dict(parameters or {}))
