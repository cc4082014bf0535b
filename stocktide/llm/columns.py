"""Column expressions shared by the corpus operators."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WHITE_SPACE = " \t\n\x0b\x0c\r"
SPACE_PATTERN = r"[\x20\x09-\x0D]"
WORD = r"[^\x20\x09-\x0D]+"


def document_id() -> Column:
    return F.col("doc_id").cast("long").alias("doc_id")


def text_or_empty(column_name: str = "text") -> Column:
    """Return the column as a string, replacing null with an empty string."""
    return F.coalesce(F.col(column_name).cast("string"), F.lit(""))


def text_bytes(column_name: str = "text") -> Column:
    return text_or_empty(column_name).cast("binary")


def word_count() -> Column:
    return F.regexp_count(text_or_empty(), F.lit(WORD)).cast("long")


def pack_row() -> Column:
    """Pack all input columns into one struct to avoid name collisions with intermediate columns."""
    return F.struct("*").alias("row")


def unpack_rows(packed_df: DataFrame, *added_columns: str) -> DataFrame:
    """Select the columns packed by `pack_row`, followed by `added_columns`, which replace any of the same name."""
    passthrough_columns = [
        name
        for name in packed_df.schema["row"].dataType.names
        if name.lower() not in added_columns
    ]
    return packed_df.select(
        *(F.col("row")[name].alias(name) for name in passthrough_columns),
        *added_columns
    )


def short_digest(value: Column) -> Column:
    """Return the SHA-256 digest truncated to 128 bits."""
    return F.substring(F.unhex(F.sha2(value, 256)), 1, 16)


def row_key() -> Column:
    """Return a non-null join key that rows share only if they have the same id and text."""
    return short_digest(F.concat_ws(":", document_id(), F.xxhash64(text_or_empty())))
