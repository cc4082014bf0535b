"""Aggregate expressions that support map-side partial aggregation, so a skewed group is never shuffled in full."""

from collections.abc import Iterable, Mapping
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F


def latest_by_id(columns: Iterable[str]) -> list[Column]:
    """Return the id and `columns` of a group's latest row. Ids are unique, so all values come from the same row."""
    return [
        F.max("id").alias("id"),
        *(F.max_by(column, "id").alias(column) for column in columns),
    ]


def has_conflicting_values(columns: Iterable[str]) -> Column:
    """Check whether any of `columns` has more than one distinct non-null value within a group."""
    return reduce(or_, (F.min(column) != F.max(column) for column in columns))


def grouping_level_name(level_names: Mapping[int, str]) -> Column:
    """Return the name of a row's grouping set. `level_names` is keyed by the `grouping_id` bitmask."""
    map_args = (
        literal
        for bitmask, name in level_names.items()
        for literal in (F.lit(bitmask).cast("long"), F.lit(name))
    )
    return F.create_map(*map_args)[F.grouping_id()].alias("group_level")
