"""Fuzzy matching of item names to the price list by edit distance, implemented as an equi-join.

Two names within d edits become equal when up to d characters are deleted from each. Joining on these
deletion variants misses no matches and compares only near-identical names, even if many share a word.
The number of variants grows quadratically with name length, so very long names are joined on
segments instead: d edits leave one of d + 1 segments intact, shifted by at most d positions.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stocktide.functions.text import normalize_name
from stocktide.scratch import materialize

LONG_NAME_THRESHOLD = 64


def match_item_names(
    ledger: DataFrame, price_list: DataFrame, max_distance: int = 2
) -> DataFrame:
    """Match each ledger name missing from the price list to the closest listed name after normalization, if any.

    Ties are broken by code point order, and `candidates` counts the tied names. Distances are tried in
    ascending order, so a name with a close match is never compared with its many more distant candidates.
    """
    master = materialize(
        price_list.withColumn("listed", normalize_name("item_name"))
        .groupBy("listed")
        .agg(F.min("item_name").alias("master_name"), F.count("*").alias("candidates"))
    )
    names = (
        ledger.groupBy("item_name")
        .agg(F.count("*").alias("ledger_rows"))
        .join(
            price_list.select("item_name", F.lit(True).alias("is_listed")),
            "item_name",
            "left",
        )
        .filter(F.isnull("is_listed"))
        .withColumn("spelling", normalize_name("item_name"))
        .join(
            master.select(
                F.col("listed").alias("spelling"), _match_struct(0).alias("match")
            ),
            "spelling",
            "left",
        )
    )
    for distance in range(1, max_distance + 1):
        names = materialize(names)
        matches = (
            join_within_edit_distance(
                names.filter(F.isnull("match")).select("spelling"), master, distance
            )
            .groupBy("spelling")
            .agg(
                F.min("master_name").alias("master_name"),
                F.sum("candidates").alias("candidates"),
            )
            .select("spelling", _match_struct(distance).alias("found"))
        )
        names = (
            names.join(matches, "spelling", "left")
            .withColumn("match", F.coalesce("match", "found"))
            .drop("found")
        )
    return names.select("item_name", "match.*", "ledger_rows").fillna({"candidates": 0})


def join_within_edit_distance(
    spellings: DataFrame, master: DataFrame, max_distance: int
) -> DataFrame:
    """Join each distinct `spelling` to every `master` row whose `listed` name is within `max_distance` edits."""
    names = master.select("listed")
    length = F.length("spelling")
    index = _deletion_join_keys(
        names.filter(F.length("listed") <= LONG_NAME_THRESHOLD), max_distance
    )
    probes = _deletion_join_keys(
        spellings.filter(length <= LONG_NAME_THRESHOLD + max_distance), max_distance
    )
    if not (
        long_names := names.filter(F.length("listed") > LONG_NAME_THRESHOLD)
    ).isEmpty():
        long_spellings = spellings.filter(
            length > LONG_NAME_THRESHOLD - max_distance
        ).distinct()
        index = index.unionByName(
            _segment_join_keys(long_names, max_distance + 1, slack=0)
        )
        probes = probes.unionByName(
            _segment_join_keys(long_spellings, max_distance + 1, slack=max_distance)
        )
    # Force a sort-merge join: Spark's size estimate ignores the hundreds of keys per name, so it might broadcast.
    pairs = (
        probes.join(index.hint("merge"), "key").select("spelling", "listed").distinct()
    )
    return pairs.filter(F.levenshtein("spelling", "listed", max_distance) >= 0).join(
        master, "listed"
    )


def _match_struct(distance: int) -> Column:
    return F.struct("master_name", F.lit(distance).alias("distance"), "candidates")


def _deletion_join_keys(names: DataFrame, max_deletions: int) -> DataFrame:
    """Generate a join `key` for each variant of the single-column `names` with up to `max_deletions` deletions."""
    (name_col,) = names.columns
    variant, pos = F.col("rest"), F.col("at")
    # Each name explodes into hundreds of rows, so repartition even a small input.
    repartitioned = names.repartition(
        names.sparkSession.sparkContext.defaultParallelism, name_col
    ).distinct()
    variants = repartitioned.select(
        name_col, F.col(name_col).alias("rest"), F.lit(1).alias("start")
    )
    for _ in range(max_deletions):
        # Delete from left to right; the position past the end means no deletion.
        # In a run of repeated characters, delete only the first, since the others produce the same variant.
        is_repeat = F.substring(variant, pos, 1) == F.substring(variant, pos - 1, 1)
        variants = (
            variants.withColumn(
                "at", F.explode(F.sequence("start", F.length(variant) + 1))
            )
            .filter((pos == F.col("start")) | ~is_repeat)
            .select(
                name_col,
                F.overlay(variant, F.lit(""), pos, 1).alias("rest"),
                pos.alias("start"),
            )
        )
    return variants.select(name_col, F.xxhash64(variant).alias("key"))


def _segment_join_keys(names: DataFrame, num_segments: int, slack: int) -> DataFrame:
    """Generate a join `key` for each name segment, varying the name length and segment offset by up to `slack`."""
    (name_col,) = names.columns

    def explode_around(centre: Column) -> Column:
        return F.explode(F.sequence(centre - slack, centre + slack))

    def get_offset(segment_index: Column) -> Column:
        return F.floor(segment_index * F.col("length") / num_segments).cast("int")

    segment_index = F.col("piece")
    segment = F.substring(
        F.col(name_col),
        F.col("start"),
        get_offset(segment_index + 1) - get_offset(segment_index),
    )
    return (
        names.withColumn("length", explode_around(F.length(name_col)))
        .withColumn("piece", F.explode(F.lit(list(range(num_segments)))))
        .withColumn("start", explode_around(get_offset(segment_index) + 1))
        .filter(F.col("start") >= 1)
        .select(name_col, F.xxhash64("length", segment_index, segment).alias("key"))
    )
