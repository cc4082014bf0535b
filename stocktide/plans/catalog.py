"""Registry for looking up and running queries by name."""

import inspect
from collections.abc import Callable, Mapping
from datetime import date
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from stocktide.period import Period
from stocktide.plans import (
    consolidation,
    estimates,
    inventory,
    lake,
    ledger,
    live,
    migration,
    publishing,
    quality,
    uploads,
    valuation,
    visits,
)

JOB_MODULES = (uploads, lake, publishing, migration, ledger)
REPORT_MODULES = (consolidation, quality, inventory, valuation, estimates)
QUERY_MODULES = (*JOB_MODULES, *REPORT_MODULES, visits, live)

QUERIES: dict[str, Callable[..., DataFrame]] = {
    name: member
    for module in QUERY_MODULES
    for name, member in vars(module).items()
    if inspect.isfunction(member)
    and member.__module__ == module.__name__
    and not name.startswith("_")
}


def run(
    name: str, spark: SparkSession, data_dir: str, parameters: Mapping[str, Any]
) -> DataFrame:
    """Run a query, coercing command-line parameters (strings or numbers) to the types of their defaults."""
    defaults = get_query_defaults(name)
    if unknown_keys := parameters.keys() - defaults.keys():
        raise ValueError(f"{name} takes {list(defaults)}, not {sorted(unknown_keys)}")
    return QUERIES[name](
        spark,
        data_dir,
        **{
            key: _coerce_to_default_type(defaults[key], value)
            for key, value in parameters.items()
        },
    )


def get_query_defaults(name: str) -> dict[str, Any]:
    """Return the query's optional parameters and their default values."""
    parameters = inspect.signature(QUERIES[name]).parameters.values()
    return {
        parameter.name: parameter.default
        for parameter in parameters
        if parameter.default is not parameter.empty
    }


def describe_query(name: str) -> str:
    """Format the query's name, docstring summary and optional parameters as one line."""
    summary = inspect.getdoc(QUERIES[name]).splitlines()[0]
    return " ".join(
        [
            f"{name}:",
            summary,
            *(f"[{key}={value}]" for key, value in get_query_defaults(name).items()),
        ]
    )


def get_query_sql(name: str) -> str | None:
    """Return the query's DuckDB reference SQL, or None if it has no exact SQL equivalent."""
    return getattr(inspect.getmodule(QUERIES[name]), f"{name.upper()}_SQL", None)


def _coerce_to_default_type(default: Any, value: Any) -> Any:
    parsers = {Period: Period.parse, date: date.fromisoformat}
    return parsers.get(type(default), type(default))(value)
