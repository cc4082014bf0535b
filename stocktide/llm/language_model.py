"""Train an unpruned n-gram language model on a whole corpus, store it as Elias-Fano tries, and score texts with it.

    model = fit(training_docs)
    scores = score(docs, model)

A text is tokenised into ASCII-lowercased words followed by an end token; a null or empty text is just the end token.
Words are identified by 64-bit hashes. Unigrams use add-one smoothing, and a longer context h is smoothed towards the
next shorter one h': P(w | h) = (count(h w) + prior_weight * P(w | h')) / (count(h) + prior_weight).

The model grows with the corpus, so it is never broadcast. The n-grams are range-partitioned into evenly sized shards,
each with its own trie file; a very frequent context simply spans several. Each task splits its texts into blocks and
sends each block's distinct n-grams to their shards for counting or lookup. See `parcels` for the routing.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from stocktide.llm.arrays import slice_by_size, concat_ranges, flag_run_starts
from stocktide.llm.blocks import block_slices
from stocktide.llm.columns import document_id, text_or_empty
from stocktide.llm.ngrams import Ngrams, TokenizedTexts
from stocktide.llm.parcels import (
    FAN_OUT,
    MESSAGE_SCHEMA,
    ShardRouter,
    shuffle_counts,
    lookup_ngrams,
)
from stocktide.llm.storage import get_shuffle_partitions, stored
from stocktide.llm.trie import LookupResult, Trie, dequantise
from stocktide.scratch import create_scratch_folder
from stocktide.sources.folders import Folder, Location

ORDER = 2
PRIOR_WEIGHT = 200.0
# Bytes of text per block and per shard. A task needs about ten times either in memory; larger values mean fewer rows.
BLOCK_BYTES = 2**23
SHARD_BYTES = 2**24
# Caps the size of the shard list, which is the only data sent to every task.
MAX_SHARDS = 2**20
SAMPLE_BYTES_PER_SHARD = 2**16
SAMPLE_STEP = 16
SCORE_BATCH_SIZE = 2**16
METADATA_FILE = "model.json"

BLOCK_SCHEMA = pa.schema({"doc_ids": pa.list_(pa.int64()), "packed": pa.binary()})


class LanguageModel(NamedTuple):
    """Model metadata. Shard i stores the n-grams in [`bounds[i]`, `bounds[i + 1]`) in `files[i]` (None if empty)."""

    folder: str
    bounds: list[list[int]]
    files: list[str | None]
    tokens: int
    distinct_tokens: int

    @classmethod
    def load(cls, spark: SparkSession, path: Location) -> LanguageModel:
        folder = Folder(spark, path)
        return cls(**folder.read_json(METADATA_FILE))._replace(folder=folder.uri)


def fit(
    docs: DataFrame,
    path: Location | None = None,
    order: int = ORDER,
    prior_weight: float = PRIOR_WEIGHT,
    block_bytes: int = BLOCK_BYTES,
    shard_bytes: int = SHARD_BYTES,
    fan_out: int = FAN_OUT,
) -> LanguageModel:
    """Count all n-grams in `docs` and write the model to a new folder shared by all executors.

    Without a `path`, the model is deleted when the application exits. A model trained on empty input gives every
    token probability 1.
    """
    if order < 1 or prior_weight <= 0:
        raise ValueError("order and prior_weight must be positive")
    spark = docs.sparkSession
    folder = _create_folder(spark, path)
    model_uri = folder.uri
    bounds = _compute_shard_bounds(docs, order, block_bytes, shard_bytes)
    router = ShardRouter(spark, bounds, fan_out)

    def count_ngrams(_: pa.Array, texts: TokenizedTexts) -> Iterator[dict]:
        ngrams, occurrences = texts.ngrams(order)
        return router.count_parcels(ngrams, np.bincount(occurrences))

    def build_trie(messages: pa.Table) -> pa.Table:
        shard = messages["shard"][0].as_py()
        ngrams, counts, boundary_counts = router.merge_counts(messages)
        # Each task attempt writes a unique file; only the file from the attempt that Spark commits is referenced.
        filename = f"trie-{shard:06}-{uuid4().hex}.arrow"
        Trie.build(ngrams, counts, boundary_counts, prior_weight).write(
            f"{model_uri}/{filename}"
        )
        # The token on the upper bound is counted by the next shard; the one on the lower bound may not be a real token.
        num_first_tokens = int(flag_run_starts(ngrams.columns[0]).sum()) - 1
        num_distinct = num_first_tokens - int(
            num_first_tokens > 0 and boundary_counts[0, 0] == 0
        )
        return pa.table(
            {
                "shard": [shard],
                "file": [filename],
                "tokens": [counts.sum()],
                "distinct": [num_distinct],
            }
        )

    by_shard = shuffle_counts(
        router, _map_blocks(docs, block_bytes, count_ngrams, MESSAGE_SCHEMA)
    )
    tries = stored(
        by_shard.applyInArrow(
            build_trie, "shard long, file string, tokens long, distinct long"
        )
    ).collect()
    files = {trie.shard: trie.file for trie in tries}
    model = LanguageModel(
        folder=model_uri,
        bounds=bounds.T.tolist(),
        files=[files.get(shard) for shard in range(router.shards)],
        tokens=sum(trie.tokens for trie in tries),
        distinct_tokens=sum(trie.distinct for trie in tries),
    )
    folder.write_json(METADATA_FILE, model._asdict())
    return model


def score(
    docs: DataFrame,
    model: LanguageModel,
    block_bytes: int = BLOCK_BYTES,
    fan_out: int = FAN_OUT,
) -> DataFrame:
    """Return a report with one row per document: doc_id, n_tokens, n_known, base_score and score.

    `n_known` counts in-vocabulary tokens. Both scores are log10 probabilities of the whole text: `base_score` uses
    exact unigram probabilities and `score` uses the quantised model. Neither depends on block or shard boundaries.
    The input may be much larger than the training corpus, as parallelism scales with the input size.
    """
    # Materialise the blocks: if they were recomputed after executor loss, lookup responses might no longer match them.
    packed_blocks = _map_blocks(docs, block_bytes, _pack_block, BLOCK_SCHEMA)
    blocks = stored(packed_blocks.withColumn("block", F.monotonically_increasing_id()))
    router = ShardRouter(
        docs.sparkSession, np.array(model.bounds, np.uint64).T, fan_out, blocks.count()
    )
    model_uri = model.folder
    normaliser = model.tokens + model.distinct_tokens + 1
    broadcast_files = docs.sparkSession.sparkContext.broadcast(model.files)

    def build_requests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block_id, packed in (
            row for batch in batches for row in zip(batch["block"], batch["packed"])
        ):
            ngrams, _ = TokenizedTexts.unpack(packed.as_py()).ngrams(router.order)
            yield from router.question_parcels(block_id.as_py(), ngrams).to_batches()

    def open_shard(shard: int) -> Callable[[Ngrams], LookupResult]:
        if filename := broadcast_files.value[shard]:
            return Trie.open(f"{model_uri}/{filename}").look_up
        return lambda ngrams: LookupResult.nothing(*ngrams.columns.shape)

    def score_block(block: pa.Table, responses: pa.Table) -> pa.Table:
        texts = TokenizedTexts.unpack(block["packed"][0].as_py())
        lookup, (_, ngram_ids) = router.merge_answers(responses), texts.ngrams(
            router.order
        )
        offsets = np.cumulative_sum(texts.lengths, include_initial=True)
        scores = (
            _score_texts(
                lookup,
                ngram_ids[offsets[span.start] : offsets[span.stop]],
                texts.lengths[span],
                normaliser,
            )
            for span in slice_by_size(texts.lengths, SCORE_BATCH_SIZE)
        )
        return pa.concat_tables(scores).add_column(
            0, "doc_id", block["doc_ids"][0].values
        )

    requests = blocks.drop("doc_ids").mapInArrow(
        build_requests, from_arrow_schema(MESSAGE_SCHEMA)
    )
    by_block = blocks.groupBy("block").cogroup(
        lookup_ngrams(router, requests, open_shard).groupBy("sender")
    )
    return by_block.applyInArrow(
        score_block,
        "doc_id long, n_tokens long, n_known long, base_score double, score double",
    )


def _create_folder(spark: SparkSession, path: Location | None) -> Folder:
    if path is None:
        folder = create_scratch_folder(spark, "language-model")
        folder.remove_at_exit()
        return folder
    folder = Folder(spark, path)
    if folder.names():
        raise FileExistsError(folder.path)
    folder.create()
    return folder


def _map_blocks(
    docs: DataFrame,
    block_bytes: int,
    make_rows: Callable[[pa.Array, TokenizedTexts], Iterable[dict]],
    schema: pa.Schema,
) -> DataFrame:
    """Apply `make_rows` to the ids and tokenised texts of each block of documents."""

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in (
            batch[rows]
            for batch in batches
            for rows in block_slices(batch["text"], block_bytes)
        ):
            yield pa.RecordBatch.from_pylist(
                list(make_rows(block["doc_id"], TokenizedTexts.read(block["text"]))),
                schema,
            )

    return docs.select(document_id(), text_or_empty().alias("text")).mapInArrow(
        map_partition, from_arrow_schema(schema)
    )


def _pack_block(doc_ids: pa.Array, texts: TokenizedTexts) -> list[dict]:
    return [{"doc_ids": doc_ids.to_pylist(), "packed": texts.pack()}]


def _compute_shard_bounds(
    docs: DataFrame, order: int, block_bytes: int, shard_bytes: int
) -> np.ndarray:
    """Estimate range partition bounds from a sample, one column of tokens per bound. Sampling never affects counts."""

    def build_sort_keys(_: pa.Array, texts: TokenizedTexts) -> Iterator[dict]:
        (tokens, columns), _ = texts.ngrams(order)
        return (
            {"packed": ngram.tobytes()}
            for ngram in tokens[columns[:, ::SAMPLE_STEP]].T.astype(">u8")
        )

    total_bytes = docs.agg(F.sum(F.octet_length(text_or_empty()) + 1)).first()[0] or 1
    num_shards = min(
        MAX_SHARDS,
        max(
            math.ceil(total_bytes / shard_bytes),
            get_shuffle_partitions(docs.sparkSession),
        ),
    )
    sample = docs.sample(
        fraction=min(1.0, num_shards * SAMPLE_BYTES_PER_SHARD / total_bytes), seed=0
    )
    keys = stored(
        _map_blocks(sample, block_bytes, build_sort_keys, MESSAGE_SCHEMA).select(
            "packed"
        )
    )
    partitioned = keys.repartitionByRange(num_shards, "packed").withColumn(
        "shard", F.spark_partition_id()
    )
    min_keys = sorted(
        key for _, key in partitioned.groupBy("shard").agg(F.min("packed")).collect()
    )
    packed_bounds = b"".join([b"\x00" * 8 * order, *min_keys[1:], b"\xff" * 8 * order])
    return np.frombuffer(packed_bounds, ">u8").astype(np.uint64).reshape(-1, order).T


def _score_texts(
    lookup: LookupResult, ngram_ids: np.ndarray, lengths: np.ndarray, normaliser: int
) -> pa.Table:
    """Score a batch of texts. Each token predicts the next, and a text's last token predicts the end token.

    `ngram_ids` holds the index in `lookup` of the n-gram starting at each token.
    """
    starts = lengths.cumsum() - lengths
    next_ids = np.roll(ngram_ids, -1)
    next_ids[starts + lengths - 1] = ngram_ids[starts]
    counts = lookup.counts[next_ids]
    probabilities = (counts + 1) / normaliser
    base_scores = np.add.reduceat(np.log10(probabilities), starts)
    positions = concat_ranges(np.zeros_like(lengths), lengths)
    for lag, (ngram_probs, backoffs) in enumerate(
        zip(lookup.probabilities, lookup.backoffs)
    ):
        lagged_ids = np.roll(ngram_ids, lag)
        smoothed = (
            dequantise(ngram_probs[lagged_ids])
            + dequantise(backoffs[lagged_ids]) * probabilities
        )
        probabilities = np.where(positions >= lag, smoothed, probabilities)
    num_known = np.add.reduceat(counts > 0, starts, dtype=np.int64)
    scores = np.add.reduceat(np.log10(np.minimum(probabilities, 1)), starts)
    return pa.table(
        {
            "n_tokens": lengths,
            "n_known": num_known,
            "base_score": base_scores,
            "score": scores,
        }
    )
