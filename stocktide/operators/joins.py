"""Skew-tolerant joins against a DataFrame that has one row per key.

Spark splits a skewed key across tasks only if both sides were shuffled for the join itself. An aggregate
on the same key has its partitioning reused, which prevents the split. These joins use null-safe
equality, which Spark treats as a different join key, so skew join optimization can still apply.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def look_up(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Left join on `keys`, adding the non-key columns of `right`, or nulls where there is no match."""
    return _join(left, right, keys, "left")


def semi_join(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows of `left` whose key exists in `right`."""
    return _join(left, right.select(*keys), keys, "semi")


def anti_join(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows of `left` whose key does not exist in `right`."""
    return _join(left, right.select(*keys), keys, "anti")


def _join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    key_aliases = {key: f"_other_{key}" for key in keys}
    join_condition = [
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in key_aliases.items()
    ]
    return left.join(right.withColumnsRenamed(key_aliases), join_condition, how).drop(
        *key_aliases.values()
    )
