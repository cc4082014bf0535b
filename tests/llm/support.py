"""Helpers for building small test corpora. All text is synthetic."""

import random
import re
from collections import Counter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DOCUMENTS_SCHEMA = pa.schema(
    {"doc_id": pa.int64(), "text": pa.string(), "source": pa.string()}
)

# Column names that collide with those the operators use, plus one that requires quoting.
COLLIDING_COLUMNS = (
    "row key size slice tie group count digest claim winner place origin taken target shard slot score features "
    "fingerprint copy root data spans kept covers cut secrets length offset ids a.b"
).split()


def generate_text(seed: int, num_words: int, vocab_size: int = 5000) -> str:
    rng = random.Random(seed)
    syllables = "ka lo mi nu re sa ti vo é ßu".split()
    word_ids = (int(vocab_size ** rng.random()) for _ in range(num_words))
    return " ".join(
        "".join(syllables[int(digit)] for digit in str(word_id)) for word_id in word_ids
    )


def make_edge_case_rows() -> list[tuple]:
    """Return rows with nulls in each column, empty, blank and very long texts, ties, and duplicate rows and IDs."""
    return [
        (1, generate_text(1, 120), "web"),
        (2, None, "web"),
        (3, "", None),
        (4, " \t\r\n\x0b\x0c", "blank"),
        (5, generate_text(5, 60_000), "books"),
        (6, generate_text(6, 80), "web"),
        (6, generate_text(6, 80), "web"),
        (7, generate_text(7, 90), "Zeitung"),
        (7, generate_text(70, 40), "Zeitung"),
        (None, generate_text(8, 70), None),
        (-9, generate_text(1, 120), "écrits"),
        (2**62, "ÄÖÜ Straße x 漢字 😀 ONE\x1ctwo \x00", "web"),
        (11, "word", "books"),
    ]


def make_documents_df(spark, rows) -> DataFrame:
    """Build a DataFrame from (doc_id, text) or (doc_id, text, source) tuples and add COLLIDING_COLUMNS."""
    table = pa.Table.from_pylist(
        [dict(zip(DOCUMENTS_SCHEMA.names, row)) for row in rows], DOCUMENTS_SCHEMA
    )
    return (
        spark.createDataFrame(table)
        .coalesce(3)
        .withColumns({name: F.lit("theirs") for name in COLLIDING_COLUMNS})
    )


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def split_lowercase_words(text: str | None) -> list[str]:
    return split_words(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))


def collect_multiset(df: DataFrame, *columns: str) -> Counter:
    return Counter(map(tuple, df.select(*columns or ["*"]).collect()))


def assert_colliding_columns_preserved(
    result_df: DataFrame, *overwritten_columns: str
) -> None:
    """Assert that each colliding column appears once and keeps its input values, unless listed as overwritten."""
    assert all(result_df.columns.count(name) == 1 for name in COLLIDING_COLUMNS)
    preserved_columns = [
        f"`{name}`" for name in COLLIDING_COLUMNS if name not in overwritten_columns
    ]
    assert set(collect_multiset(result_df, *preserved_columns)) == {
        ("theirs",) * len(preserved_columns)
    }
