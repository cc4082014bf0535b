"""Run the corpus operators with production settings on a directory containing `documents` and `labels` tables.

Each query reduces its operator's output to a report with digests in place of texts. Where a report can be
expressed in SQL, the equivalent DuckDB query is defined alongside it.
"""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stocktide.llm import (
    exact_dedup,
    language_model,
    mixing,
    packing,
    passages,
    quality,
    secret_scan,
    sharding,
    simhash,
)
from stocktide.llm.columns import text_bytes, text_or_empty

SHARDS = 40
QUALITY_THRESHOLD = 0.3
SEQUENCE_TOKENS = 2048
TOKENIZER = "word_bpe_49k.json"
SOURCE_WEIGHTS = mixing.cyclic_weights((5, 2, 1))


def read_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def is_in_fold(fold: int, num_folds: int) -> Column:
    """Check whether the CRC-32 of `doc_id` as a string, modulo `num_folds`, equals `fold`. Null ids are in no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def train_quality_model(docs: DataFrame, data_dir: str) -> quality.QualityModel:
    """Train the classifier on the `quality` label, holding out the first of five folds."""
    return quality.fit(
        docs,
        read_table(docs.sparkSession, data_dir, "labels").filter(~is_in_fold(0, 5)),
    )


def build_token_chunks(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokenize and chunk documents, adding a checksum of the token ids. `tokenizer_dir` defaults to $TOKENIZER_DIR."""
    tokenizer_file = Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER)
    chunks = packing.tokenize_and_chunk(
        docs, tokenizer_file, SEQUENCE_TOKENS, by_word=True
    )
    return chunks.withColumn("ids_crc32", F.crc32("ids"))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a shard and slot, across 40 shards with contiguous id ranges and nearly equal byte sizes."""
    records = read_table(spark, data_dir).select(
        "doc_id",
        sharding.record_size().alias("size"),
        F.crc32(text_bytes()).alias("text_crc32"),
        F.lit("bytes").alias("law"),
    )
    return sharding.assign_shards(records, SHARDS).withColumn(
        "grown_shard", F.lit(None).cast("int")
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report per-document statistics after removing every 200-byte substring that is repeated in the corpus."""
    num_bytes = F.octet_length(text_or_empty()).cast("long")
    return passages.remove_repeated_passages(
        read_table(spark, data_dir).select("doc_id", "text")
    ).select(
        "doc_id",
        num_bytes.alias("n_bytes"),
        (num_bytes - F.length("kept")).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score, predicted label and whether it was held out from training."""
    docs = read_table(spark, data_dir)
    predicted = (F.col("score") >= QUALITY_THRESHOLD).cast("int")
    scored = quality.score(docs, train_quality_model(docs, data_dir))
    return scored.select(
        "doc_id",
        is_in_fold(0, 5).alias("held_out"),
        "score",
        predicted.alias("predicted"),
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash of four-word shingles and the smallest id in its connected component.

    Two documents are connected if their fingerprints are within Hamming distance 4.
    """
    marked = simhash.mark_near_duplicates(read_table(spark, data_dir))
    return marked.withColumn(
        "fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under a model trained on all but the third of seven folds."""
    docs = read_table(spark, data_dir)
    is_held_out = is_in_fold(2, 7)
    model = language_model.fit(docs.filter(~is_held_out))
    return language_model.score(docs, model).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's secrets as `kind:start:end`, with counts and a digest of the base rule matches.

    Base rule spans cover the whole match, so an assignment's span starts at the variable name.
    """

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span.kind.isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    base_kinds = [rule.kind for rule in secret_scan.BASE_RULES]
    rules = [
        *(rule._replace(whole_match=True) for rule in secret_scan.BASE_RULES),
        *secret_scan.FORMAT_RULES,
    ]
    return secret_scan.find_secrets(read_table(spark, data_dir), rules).select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        F.sha2(format_spans(filter_by_kind(*base_kinds)), 256).alias("base_sha256"),
        format_spans(F.col("secrets")).alias("spans"),
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack document chunks into 2,048-token sequences and return the position of each chunk."""
    return packing.assign_sequences(
        build_token_chunks(read_table(spark, data_dir)).drop("ids"), SEQUENCE_TOKENS
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word allocation in a corpus-sized mix, with source weights cycling through 5, 2, 1."""
    return mixing.allocate_budget(read_table(spark, data_dir), SOURCE_WEIGHTS)


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's duplicate group, ignoring whitespace, and the document retained from that group."""
    marked = exact_dedup.mark_duplicates(read_table(spark, data_dir))
    return marked.withColumn("text_sha256", F.lower(F.hex("digest"))).drop("digest")


EXACT_DUPLICATES_SQL = r"""
WITH texts AS (
    SELECT doc_id, length(coalesce(text, '')) AS code_points,
           regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g') AS squeezed
    FROM documents
)
SELECT doc_id,
       first_value(doc_id) OVER (PARTITION BY squeezed ORDER BY code_points DESC, doc_id) AS keep_id,
       count(*) OVER (PARTITION BY squeezed) AS group_size,
       doc_id = keep_id AS kept,
       sha256(squeezed) AS text_sha256
FROM texts
"""
