"""Running totals over groups of any size."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stocktide.scratch import materialize


def with_running_totals(
    df: DataFrame,
    amount_col: str,
    order_by: Sequence[Column | str],
    group_by: Sequence[str] = (),
) -> DataFrame:
    """Add `position` (1-based), `amount_before` and `group_amount`. The ordering must have no ties.

    A plain window would move each group, or all rows if ungrouped, into a single partition. Instead, rows
    are range-partitioned, each partition is summed independently, and only one subtotal per partition and
    group is accumulated. The partitioned rows are materialized so both passes see the same boundaries.
    """
    partitioned = materialize(
        df.repartitionByRange(*group_by, *order_by).withColumns(
            {
                "_group": F.struct(*group_by) if group_by else F.lit(0),
                "_slice": F.spark_partition_id(),
            }
        )
    )
    group_window = Window.partitionBy("_group")
    preceding_partitions = group_window.orderBy("_slice").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = (
        partitioned.groupBy("_group", "_slice")
        .agg(F.count("*").alias("_rows"), F.sum(amount_col).alias("_amount"))
        .select(
            "_group",
            "_slice",
            F.sum("_rows").over(preceding_partitions).alias("_rows_before"),
            F.sum("_amount").over(preceding_partitions).alias("_amount_before"),
            F.sum("_amount").over(group_window).alias("group_amount"),
        )
    )
    window = (
        Window.partitionBy("_group", "_slice")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return partitioned.join(offsets, ["_group", "_slice"]).select(
        *df.columns,
        (F.zeroifnull("_rows_before") + F.row_number().over(window)).alias("position"),
        (
            F.zeroifnull("_amount_before")
            + F.sum(amount_col).over(window)
            - F.col(amount_col)
        ).alias("amount_before"),
        "group_amount",
    )
