"""Distributed prefix sums built from per-partition totals, so large groups never have to fit in a single task."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stocktide.llm.storage import stored


def prefix_sums(
    df: DataFrame,
    value_cols: Sequence[str],
    order_by: Sequence[str],
    group_by: Sequence[str] = (),
) -> DataFrame:
    """For each value column, add its exclusive prefix sum `<name>_before` and its total `<name>_total` per group.

    Rows are range-partitioned into evenly sized slices. Nulls sort first and form their own group. Ties are
    broken arbitrarily, and tied rows may span multiple slices.
    """
    with_tiebreaker = stored(df.withColumn("tie", F.monotonically_increasing_id()))
    sort_cols = [*order_by, "tie"]
    sliced = checkpoint_slices(
        with_tiebreaker.repartitionByRange(*group_by, *sort_cols)
    )
    return prefix_sums_over_slices(sliced, value_cols, sort_cols, group_by).drop("tie")


def checkpoint_slices(df: DataFrame) -> DataFrame:
    """Materialize each row's partition id as `slice`, so that later passes see the same partitioning."""
    return stored(df.withColumn("slice", F.spark_partition_id()))


def prefix_sums_over_slices(
    sliced: DataFrame,
    value_cols: Sequence[str],
    order_by: Sequence[str],
    group_by: Sequence[str] = (),
) -> DataFrame:
    """Compute prefix sums ordered by slice, then by `order_by` within each slice.

    Each slice is summed independently. Only one total per slice and group is exchanged between slices.
    """
    keyed = sliced.withColumn("group", F.struct(*group_by) if group_by else F.lit(0))
    group_window = Window.partitionBy("group")
    preceding_slices = group_window.orderBy("slice").rowsBetween(
        Window.unboundedPreceding, -1
    )
    preceding_rows = (
        Window.partitionBy("group", "slice")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    slice_totals = keyed.groupBy("group", "slice").agg(
        *(F.sum(name).alias(name) for name in value_cols)
    )
    offsets = slice_totals.select(
        "group",
        "slice",
        *(
            F.zeroifnull(F.sum(name).over(preceding_slices)).alias(f"{name}_before")
            for name in value_cols
        ),
        *(F.sum(name).over(group_window).alias(f"{name}_total") for name in value_cols),
    )
    prefix_sum_cols = {
        f"{name}_before": F.col(f"{name}_before")
        + F.zeroifnull(F.sum(name).over(preceding_rows))
        for name in value_cols
    }
    return (
        keyed.join(offsets, ["group", "slice"])
        .withColumns(prefix_sum_cols)
        .drop("group", "slice")
    )
