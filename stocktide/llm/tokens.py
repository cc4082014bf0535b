"""Encode texts as token ids, packed as little-endian unsigned 32-bit integers."""

import json
import os
import re
from collections.abc import Sequence
from struct import pack

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from stocktide.llm.blocks import split_words

ID_BYTES = 4
WORD_CACHE_SIZE = 1_000_000
WORDS_PER_CALL = 64
# A rare single-token word that marks word boundaries when a batch is tokenised in one call.
WORD_SEPARATOR = "^"

# Preprocessing in CLIP's tokenizers: lower-case, then split into runs of letters and of punctuation.
RUN_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
RUN_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
RUN_PRE_TOKENIZERS = [
    {
        "type": "Split",
        "pattern": {"Regex": RUN_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": False,
    },
]
# Words that only need lower-casing and splitting: NFC never combines these letters. Apostrophes have special rules.
PUNCTUATION_PATTERN = r"[!-&(-/:-@\[-`{}~]*+"
PLAIN_WORD = re.compile(
    f"({PUNCTUATION_PATTERN})([A-Za-zÀ-ÖØ-öø-ÿА-я]*+)({PUNCTUATION_PATTERN})"
)
# Byte-level models represent each byte as its Latin-1 character, but remap the unprintable ones.
UNPRINTABLE = {
    byte: 256 + index for index, byte in enumerate([*range(33), *range(127, 161), 173])
}


def pack_ids(ids: Sequence[int]) -> bytes:
    return pack(f"<{len(ids)}I", *ids)


def read_tokenizer(path: str | os.PathLike) -> Tokenizer:
    """Load a tokenizer from a JSON file, with truncation and padding disabled."""
    tokenizer = Tokenizer.from_file(os.fspath(path))
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def supports_run_encoding(tokenizer: Tokenizer) -> bool:
    """Check whether preprocessing just splits a plain word into lower-cased letters and surrounding punctuation."""
    config = json.loads(tokenizer.to_str())
    return (
        config["normalizer"] == {"type": "Sequence", "normalizers": RUN_NORMALIZERS}
        and config["pre_tokenizer"]
        == {"type": "Sequence", "pretokenizers": RUN_PRE_TOKENIZERS}
        and not any(
            token["normalized"] or PLAIN_WORD.fullmatch(token["content"])
            for token in config["added_tokens"]
        )
    )


class TextEncoder:
    """Encodes each text with a single tokenizer call."""

    def __init__(self, tokenizer: Tokenizer):
        # Spark already runs a task on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = tokenizer

    def encode(self, texts: pa.Array) -> list[bytes]:
        return [
            pack_ids(self._ids(text)) for text in texts.cast(pa.binary()).to_pylist()
        ]

    def _ids(self, text: bytes) -> list[int]:
        return self._tokenizer.encode_batch_fast(
            [text.decode(errors="replace")], add_special_tokens=False
        )[0].ids


class WordEncoder(TextEncoder):
    """Tokenises each distinct word once using a bounded cache. Only valid for tokenizers that discard whitespace."""

    def __init__(self, tokenizer: Tokenizer, cache: dict[bytes, bytes]):
        super().__init__(tokenizer)
        self._known = cache
        (self._divider,) = self._ids(WORD_SEPARATOR.encode())

    def encode(self, texts: pa.Array) -> list[bytes]:
        if len(self._known) > WORD_CACHE_SIZE:
            self._known.clear()
        words = split_words(texts)
        vocabulary = words.vocabulary.cast(pa.binary()).to_numpy(zero_copy_only=False)
        encodings = list(map(self._known.get, vocabulary))
        cache_misses = [index for index, ids in enumerate(encodings) if ids is None]
        self._learn(vocabulary[cache_misses].tolist())
        for index in cache_misses:
            encodings[index] = self._known[vocabulary[index]]
        ids = pa.array(encodings, pa.binary()).take(words.indexes)
        ids_by_text = pa.ListArray.from_arrays(
            np.searchsorted(words.texts, np.arange(len(texts) + 1)), ids
        )
        return pc.binary_join(ids_by_text, b"").to_pylist()

    def _learn(self, words: list[bytes]) -> None:
        for start in range(0, len(words), WORDS_PER_CALL):
            self._learn_in_one_call(words[start : start + WORDS_PER_CALL])

    def _learn_in_one_call(self, words: list[bytes]) -> None:
        """Tokenise and cache a batch of words in one call, since call overhead costs as much as encoding a word.

        Falls back to one call per word if any word contains the separator token.
        """
        ids = np.array(self._ids(f" {WORD_SEPARATOR} ".encode().join(words)), "<u4")
        boundaries = (np.flatnonzero(ids == self._divider) * ID_BYTES).tolist()
        if len(boundaries) == len(words) - 1:
            packed = ids.tobytes()
            parts = (
                packed[start + ID_BYTES : end]
                for start, end in zip([-ID_BYTES, *boundaries], [*boundaries, None])
            )
        else:
            parts = (pack_ids(self._ids(word)) for word in words)
        self._known.update(zip(words, parts))


class RunEncoder(WordEncoder):
    """Passes the runs of plain words directly to the model, so `Word`, `word,` and `(word)` share a cached run.

    Only valid when `supports_run_encoding` is true. All other words go through the full tokenizer pipeline.
    """

    def __init__(self, tokenizer: Tokenizer, cache: dict[bytes, bytes]):
        super().__init__(tokenizer, cache)
        self._model = tokenizer.model

    def _learn(self, words: list[bytes]) -> None:
        fallback_words = []
        for word in words:
            if match := PLAIN_WORD.fullmatch(word.decode(errors="replace")):
                self._known[word] = b"".join(
                    [
                        self._run_ids(run.lower().encode())
                        for run in match.groups()
                        if run
                    ]
                )
            else:
                fallback_words.append(word)
        super()._learn(fallback_words)

    def _run_ids(self, run: bytes) -> bytes:
        if (ids := self._known.get(run)) is None:
            byte_level_text = (
                run.decode()
                if run.isascii()
                else run.decode("latin-1").translate(UNPRINTABLE)
            )
            ids = self._known[run] = pack_ids(
                [token.id for token in self._model.tokenize(byte_level_text)]
            )
        return ids
