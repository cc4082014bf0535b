"""Validation and normalization of warehouse ids and item names."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_blank(column: str) -> Column:
    """Check whether a string is null, empty or only spaces."""
    # "!" sorts right after the space. Unlike trim, this predicate can be pushed down to skip files without blanks.
    may_be_blank = F.isnull(column) | (F.col(column) < "!")
    return may_be_blank & (F.coalesce(F.trim(column), F.lit("")) == "")


def normalize_unicode(column: str) -> Column:
    """Normalize to Unicode NFC using the ICU library bundled with Spark. ASCII text skips the call."""
    normalized = F.java_method(
        F.lit("com.ibm.icu.text.Normalizer"), F.lit("compose"), column, F.lit(False)
    )
    return F.when(F.octet_length(column) > F.length(column), normalized).otherwise(
        F.col(column)
    )


def normalize_name(column: str) -> Column:
    """Normalize a name's case, spacing and Unicode form. Accents are preserved."""
    normalized = F.trim(F.lower(normalize_unicode(column)))
    return F.when(
        F.col(column).contains("  "), F.regexp_replace(normalized, " +", " ")
    ).otherwise(normalized)
