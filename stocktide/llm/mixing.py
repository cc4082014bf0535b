"""Mix data sources according to target weights, with word-level precision.

Each source's documents are ordered by a seeded hash, and their word counts are summed cumulatively. A source's budget
covers some full epochs plus a prefix of that order, ending at a cutoff inside one document. The plan only needs each
source's cutoff, so the texts are never sorted.

A null source is treated like any other, and texts without words are never sampled. Rows with the same source, id and
size share a sort key; if the cutoff falls on that key, they split the remaining budget, rounded down.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stocktide.llm.columns import SPACE_PATTERN, WORD, document_id, pack_row, word_count
from stocktide.llm.prefix_sums import prefix_sums
from stocktide.llm.storage import stored

# Adds a `weight` column to a DataFrame with one row per `source`.
Weighting = Callable[[DataFrame], DataFrame]


def named_weights(weights: Mapping[str | None, float]) -> Weighting:
    """Assign weights by source name. Unlisted sources are excluded from the mix."""
    _validate_weights(list(weights.values()))

    def add_weights(sources: DataFrame) -> DataFrame:
        cases = (
            F.when(F.col("source").eqNullSafe(name), float(weight))
            for name, weight in weights.items()
        )
        return sources.withColumn("weight", F.coalesce(*cases, F.lit(0.0)))

    return add_weights


def cyclic_weights(weights: Sequence[float]) -> Weighting:
    """Assign weights round-robin to the sources in code point order, nulls last."""
    _validate_weights(weights)

    def add_weights(sources: DataFrame) -> DataFrame:
        counted = sources.withColumns(
            {"unnamed": F.isnull("source"), "sources": F.lit(1)}
        )
        weight_idx = (F.col("sources_before") % len(weights)).cast("int")
        weight = F.lit([float(weight) for weight in weights])[weight_idx]
        return prefix_sums(counted, ["sources"], ["unnamed", "source"]).select(
            *sources.columns, weight.alias("weight")
        )

    return add_weights


def allocate_budget(
    docs: DataFrame,
    weighting: Weighting,
    share: float = 1.0,
    max_epochs: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Return a report with one row per document: doc_id, size, source_size, target, taken and source (sizes in words).

    The total budget is `share` times the corpus word count, allocated by weight. Each source is capped at `max_epochs`
    times its size, and any shortfall is redistributed to the others by weight. Deterministic for a given seed.
    """
    keys = stored(docs.select(*_sampling_keys(seed)))
    allocated = _apply_mix_plan(
        keys, _build_mix_plan(keys, weighting, share, max_epochs)
    )
    return allocated.select(
        "place.doc_id", "place.size", "source_size", "target", "taken", "origin.source"
    )


def mix(
    docs: DataFrame,
    weighting: Weighting,
    share: float = 1.0,
    max_epochs: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Build the mix described by `allocate_budget`, with the columns of `docs` and one row per sampled copy.

    In the row at each source's cutoff, `text` is truncated after the last allocated word.
    """
    keyed = docs.select(pack_row(), *_sampling_keys(seed))
    allocated = _apply_mix_plan(
        keyed, _build_mix_plan(stored(keyed.drop("row")), weighting, share, max_epochs)
    )
    size = F.col("place.size")
    text = F.col("row.text")
    remaining_per_copy = F.when(
        F.col("taken") > 0, F.sequence("taken", F.lit(1), -size)
    )
    # All quantifiers are possessive, so matching needs no backtracking stack regardless of the word count.
    prefix_pattern = F.format_string(
        f"^(?:{SPACE_PATTERN}*+{WORD}+){{%d}}+", "words_left"
    )
    truncated = F.when(F.col("words_left") >= size, text).otherwise(
        F.regexp_substr(text, prefix_pattern)
    )
    exploded = allocated.select(
        "row", "place", F.explode(remaining_per_copy).alias("words_left")
    )
    return exploded.select(
        F.col("row").withField("text", truncated).alias("row")
    ).select("row.*")


def _sampling_keys(seed: int) -> tuple[Column, Column]:
    """Return a null-safe join key (the source wrapped in a struct) and the row's sort key within its source."""
    id_hash = F.xxhash64(F.lit(seed), document_id()).alias("key")
    join_key = F.struct(F.col("source").cast("string").alias("source"))
    return join_key.alias("origin"), F.struct(
        id_hash, document_id(), word_count().alias("size")
    ).alias("place")


def _build_mix_plan(
    keys: DataFrame, weighting: Weighting, share: float, max_epochs: int
) -> DataFrame:
    """Compute each source's size, target, full epochs, cutoff key and the words allocated at the cutoff."""
    if share < 0 or max_epochs < 1:
        raise ValueError(
            "share must not be negative, and max_epochs must be at least 1"
        )
    sources = stored(
        keys.groupBy("origin.source").agg(F.sum("place.size").alias("source_size"))
    )
    budgets = stored(
        _compute_targets(weighting(sources), share, max_epochs).selectExpr(
            "struct(source) AS origin",
            "source_size",
            "target",
            "bigint(round(target)) div greatest(source_size, 1) AS epochs",
            "bigint(round(target)) % greatest(source_size, 1) AS remainder",
        )
    )
    key_totals = keys.groupBy("origin", "place").agg(
        F.sum("place.size").alias("words"), F.count("*").alias("rows")
    )
    cutoffs = (
        prefix_sums(key_totals, ["words"], ["place"], ["origin"])
        .join(budgets, "origin")
        .filter("words_before <= remainder AND remainder < words_before + words")
        .selectExpr(
            "origin",
            "place AS last_place",
            "(remainder - words_before) div rows AS last_words",
        )
    )
    return stored(budgets.join(cutoffs, "origin", "left"))


def _compute_targets(sources: DataFrame, share: float, max_epochs: int) -> DataFrame:
    """Add `target` by water-filling: the lesser of the source's cap and its weight times a common level.

    Sources saturate in order of cap / weight. Each source gives a candidate level, assuming that exactly the sources
    before it are saturated. The true level is the highest candidate, so no iterative redistribution is needed.
    """
    capped = sources.withColumn("cap", F.col("source_size") * max_epochs)
    with_sort_key = capped.withColumn(
        "order", -F.try_divide("cap", "weight")
    ).withColumn("usable", F.when(F.col("weight") > 0, F.col("cap")).otherwise(0))
    cumulative = prefix_sums(
        with_sort_key, ["usable", "weight", "source_size"], ["order", "source"]
    )
    saturated = F.col("usable_total") - F.col("usable_before") - F.col("usable")
    candidate = F.try_divide(
        F.col("source_size_total") * share - saturated,
        F.col("weight_before") + F.col("weight"),
    )
    level = cumulative.agg(F.max(candidate)).first()[0] or 0.0
    return cumulative.withColumn(
        "target", F.least(F.col("cap").cast("double"), F.col("weight") * level)
    )


def _apply_mix_plan(keyed: DataFrame, plan: DataFrame) -> DataFrame:
    sort_key = F.col("place")
    cutoff = F.col("last_place")
    size = F.col("place.size")
    partial_epoch_words = (
        F.when(sort_key < cutoff, size)
        .when(sort_key == cutoff, F.col("last_words"))
        .otherwise(0)
    )
    return keyed.join(plan, "origin").withColumn(
        "taken", F.col("epochs") * size + partial_epoch_words
    )


def _validate_weights(weights: Sequence[float]) -> None:
    if not weights or min(weights) < 0:
        raise ValueError("there must be a weight, and none may be negative")
