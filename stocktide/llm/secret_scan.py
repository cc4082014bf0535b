"""Detect credentials in text, evaluating all rules in a single pass over the bytes."""

import re
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stocktide.llm.automaton import BOUNDARY, Automaton, compile_patterns, fixed_width
from stocktide.llm.blocks import block_slices
from stocktide.llm.columns import text_bytes


class SecretRule(NamedTuple):
    """Match a fixed-width `marker` followed by a run of `alphabet`, at least `min_length` characters in total.

    The secret must follow `context`, which never counts towards that length and is included in the span only if
    `whole_match` is set. A match that is too short is discarded, and scanning resumes after it.
    """

    kind: str
    alphabet: str
    min_length: int
    marker: str = ""
    context: str = ""
    ignore_case: bool = False
    whole_match: bool = False

    @property
    def pattern(self) -> str:
        return f"({self.context}){self.marker}{self.alphabet}+"


ASSIGNMENT_PATTERN = (
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
)

BASE_RULES = (
    SecretRule(
        "assign", "[A-Za-z0-9+/_.=-]", 12, context=ASSIGNMENT_PATTERN, ignore_case=True
    ),
    SecretRule("access", "[A-Z0-9]", 18, marker="AKIA"),
    SecretRule("hex", "[0-9a-f]", 16),
)

# Credentials in publicly documented formats.
FORMAT_RULES = (
    SecretRule(
        "bearer",
        "[A-Za-z0-9+/_.=~-]",
        20,
        context=r"authorization:\x20*bearer\x20+",
        ignore_case=True,
    ),
    SecretRule(
        "private_key",
        r"[A-Za-z0-9+/=\r\n]",
        40,
        context=r"-----BEGIN [A-Z ]*PRIVATE KEY-----",
    ),
    SecretRule("web_token", "[A-Za-z0-9_.-]", 40, marker="eyJ"),
    SecretRule("github", "[A-Za-z0-9]", 40, marker="gh[oprsu]_"),
    SecretRule("slack", "[A-Za-z0-9-]", 24, marker="xox[abprs]-"),
)

RULES = BASE_RULES + FORMAT_RULES


def find_secrets(docs: DataFrame, rules: Sequence[SecretRule] = RULES) -> DataFrame:
    """Add `secrets`, an array of (kind, start, end) spans with code point offsets and an exclusive end.

    Spans are sorted by start, then by rule order. Spans of the same kind never overlap; those of different kinds
    may. Null and empty texts have no spans. Each row is scanned independently, with no shuffle.
    """
    automaton = compile_patterns([(rule.pattern, rule.ignore_case) for rule in rules])
    marker_widths = [fixed_width(rule.marker) for rule in rules]

    @F.arrow_udf("array<struct<kind: string, start: long, end: long>>")
    def scan_secrets(texts: pa.Array) -> pa.Array:
        blocks = (texts[block].to_pylist() for block in block_slices(texts))
        return pa.concat_arrays(
            [_scan(block, automaton, rules, marker_widths) for block in blocks]
        )

    return docs.withColumn("secrets", scan_secrets(text_bytes()))


def _scan(
    texts: list[bytes],
    automaton: Automaton,
    rules: Sequence[SecretRule],
    marker_widths: list[int],
) -> pa.Array:
    data = BOUNDARY.join([b"", *texts, b""])
    accept_masks = automaton.scan(data)
    change_offsets = np.flatnonzero(accept_masks[1:] != accept_masks[:-1]) + 1
    toggled_bits = accept_masks[change_offsets] ^ accept_masks[change_offsets - 1]
    continuation_offsets = np.flatnonzero(np.frombuffer(data, np.uint8) & 0xC0 == 0x80)

    def to_char_offsets(byte_offsets: np.ndarray) -> np.ndarray:
        return byte_offsets - np.searchsorted(continuation_offsets, byte_offsets)

    matches = []
    for rule_index, (rule, marker_width) in enumerate(zip(rules, marker_widths)):
        match_bounds = change_offsets[toggled_bits & (1 << rule_index) != 0]
        starts = match_bounds[::2] - marker_width
        ends = match_bounds[1::2]
        valid = np.flatnonzero(ends - starts >= rule.min_length)
        valid = valid[
            to_char_offsets(ends[valid]) - to_char_offsets(starts[valid])
            >= rule.min_length
        ]
        if rule.whole_match and rule.context:
            starts[valid] = _find_context_starts(
                data, rule, np.append(0, ends)[valid], starts[valid]
            )
        starts = to_char_offsets(starts[valid])
        ends = to_char_offsets(ends[valid])
        matches.append(
            np.column_stack((starts, np.full_like(starts, rule_index), ends))
        )
    starts, rule_indices, ends = np.unique(np.concatenate(matches), axis=0).T

    text_starts = to_char_offsets(np.cumsum([1, *(len(text) + 1 for text in texts)]))
    list_offsets = np.searchsorted(starts, text_starts)
    base_offsets = np.repeat(text_starts[:-1], np.diff(list_offsets))
    kinds = pa.array([rule.kind for rule in rules]).take(rule_indices)
    spans = pa.StructArray.from_arrays(
        [kinds, starts - base_offsets, ends - base_offsets], ["kind", "start", "end"]
    )
    return pa.ListArray.from_arrays(list_offsets, spans)


def _find_context_starts(
    data: bytes, rule: SecretRule, previous_ends: np.ndarray, secret_starts: np.ndarray
) -> list[int]:
    """Return the leftmost start of each secret's context, within the same text and after the previous match."""
    context_regex = re.compile(
        rf"(?:{rule.context})\Z".encode(),
        re.IGNORECASE if rule.ignore_case else re.NOFLAG,
    )
    return [
        context_regex.search(
            data, max(low, data.rfind(BOUNDARY, low, high) + 1), high
        ).start()
        for low, high in zip(previous_ends.tolist(), secret_starts.tolist())
    ]
