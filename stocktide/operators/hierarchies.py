"""Traversal of successor and supplier hierarchies, which may be arbitrarily deep and contain cycles.

Both use pointer jumping: each iteration self-joins the paths found so far, so their maximum length
grows exponentially and a chain of a million edges takes ten iterations. Each iteration is
materialized to truncate the lineage.
"""

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stocktide.functions.stock import closing_stock, closing_value
from stocktide.operators.joins import look_up
from stocktide.scratch import materialize

# Number of paths from one iteration that are concatenated in the next.
STEPS_PER_ITERATION = 4


def build_edges(df: DataFrame, key_col: str, target_col: str) -> DataFrame:
    """Build a (`node`, `target`) edge for each row whose target exists. Null or dangling references end a path."""
    edges = df.select(F.col(key_col).alias("node"), F.col(target_col).alias("target"))
    return edges.join(df.select(F.col(key_col).alias("target")), "target", "semi")


def find_terminal_nodes(edges: DataFrame) -> DataFrame:
    """Return whether each source `node`'s path terminates (`ended`) and, if so, its final `target` and `hops`.

    A chain has a node at every distance from its terminal node. So once no path has `max_hops - 1`
    hops, no chain is that long, and all unterminated paths have entered a cycle.
    """
    hops = F.col("hops")
    iterations = _extend_paths(
        edges.withColumn("hops", F.lit(1).cast("long")),
        "hops",
        hops + F.col("next.hops"),
    )
    paths, max_hops = next(iterations)
    while not paths.filter(hops == max_hops - 1).isEmpty():
        paths, max_hops = next(iterations)
    return paths.withColumn("ended", hops < max_hops)


def transitive_closure(edges: DataFrame) -> DataFrame:
    """Return the distinct pairs of a `node` and a `target` reachable from it, excluding self-pairs."""
    iterations = _extend_paths(
        edges.withColumn("seen", F.array("target")),
        "seen",
        F.array_union("seen", "next.seen"),
    )
    paths, max_hops = next(iterations)
    while not paths.filter(F.size("seen") == max_hops).isEmpty():
        paths, max_hops = next(iterations)
    return paths.select("node", F.explode("seen").alias("target")).filter(
        F.col("node") != F.col("target")
    )


def _extend_paths(
    paths: DataFrame, acc_col: str, merged: Column
) -> Iterator[tuple[DataFrame, int]]:
    """Yield `(paths, max_hops)` after each iteration, with each node's path truncated at `max_hops`.

    Each path accumulates a value in `acc_col`. `merged` computes that value after appending the path `next`.
    """
    max_hops = 1
    while True:
        next_paths = paths.select(
            F.col("node").alias("target"), F.struct("target", acc_col).alias("next")
        )
        for _ in range(STEPS_PER_ITERATION - 1):
            paths = paths.join(next_paths, "target", "left").select(
                "node",
                F.coalesce("next.target", "target").alias("target"),
                F.coalesce(merged, acc_col).alias(acc_col),
            )
        paths = materialize(paths)
        max_hops = max_hops * STEPS_PER_ITERATION
        yield paths, max_hops


def roll_up_successors(price_list: DataFrame, reports: DataFrame) -> DataFrame:
    """Resolve each listed item to its current successor, with its own issues and its item family's total."""
    terminals = find_terminal_nodes(build_edges(price_list, "item_name", "replaced_by"))
    item_issues = reports.groupBy("item_name").agg(F.sum("issues").alias("issues"))
    is_current = F.isnull("ended")
    has_terminal = F.col("ended")
    items = materialize(
        price_list.join(
            terminals.withColumnRenamed("node", "item_name"), "item_name", "left"
        )
        .join(item_issues, "item_name", "left")
        .select(
            "item_name",
            F.when(is_current, F.col("item_name"))
            .when(has_terminal, F.col("target"))
            .alias("current_item"),
            F.when(is_current, 0)
            .when(has_terminal, F.col("hops"))
            .cast("int")
            .alias("hops"),
            F.zeroifnull("issues").alias("own_issues"),
        )
    )
    family_totals = (
        items.dropna()
        .groupBy("current_item")
        .agg(F.sum("own_issues").alias("family_issues"))
    )
    return look_up(items, family_totals, ["current_item"])


def roll_up_supply_trees(sites: DataFrame, reports: DataFrame) -> DataFrame:
    """Aggregate one day's deduplicated reports by item over each site and all sites downstream of it."""
    suppliers = transitive_closure(
        build_edges(sites, "warehouse_id", "supplied_by")
    ).toDF("warehouse_id", "root")
    trees = suppliers.unionByName(
        sites.select("warehouse_id", F.col("warehouse_id").alias("root"))
    )
    is_root = F.col("warehouse_id") == F.col("root")
    return (
        reports.join(trees, "warehouse_id")
        .groupBy("root", "item_name")
        .agg(
            F.count("*").alias("holders"),
            F.sum(F.when(is_root, closing_stock()).otherwise(0)).alias("own_stock"),
            F.sum(closing_stock()).alias("tree_stock"),
            F.sum(closing_value()).alias("tree_value"),
        )
        .withColumnRenamed("root", "warehouse_id")
    )
