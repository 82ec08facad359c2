"""Token counts of whole texts under a byte-level BPE tokenizer, without encoding every text.

Byte-level BPE never merges across pre-tokens, so a text's token count is the
sum over its pre-tokens. Two tiers give each pre-token's length inside the task
that reads the text: a broadcast table of frequent pre-tokens, those that made it into the
tokenizer's vocabulary, and for the rest a bounded cache in each worker, filled by the
tokenizer itself and kept from task to task. Pre-tokens are never shuffled.
"""

from __future__ import annotations

import json
import re
import sys
import unicodedata
from collections.abc import Iterator

import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

#: How byte-level BPE tokenizers cut a text into pre-tokens: letters, numbers, other signs, white space.
PRE_TOKEN = re.compile(r"'(?:[stmd]|re|ve|ll)| ?[^\W\d_]+| ?\d+| ?(?:[^\s\w]|_)+|\s+(?!\S)|\s+")
_BLOCK_END = re.compile(r"(?<=\S)\s")
_BLOCK_CHARS = 1 << 18
#: Entries of a worker's cache besides the table.
CACHE_SIZE = 1 << 19


def _blocks(text: str) -> Iterator[str]:
    """Cut a long text where white space follows a word, which no pre-token spans."""
    start = 0
    while len(text) - start > _BLOCK_CHARS and (end := _BLOCK_END.search(text, start + _BLOCK_CHARS)):
        yield text[start : end.start()]
        start = end.start()
    yield text[start:]


def _special_strings(tokenizer_json: str) -> list[str]:
    """Strings that the tokenizer always takes as one token; raise if it works in another way."""
    spec = json.loads(tokenizer_json)
    pre, added = spec.get("pre_tokenizer") or {}, spec.get("added_tokens") or []
    plain = pre.get("type") == "ByteLevel" and pre.get("use_regex", True) and not pre.get("add_prefix_space")
    if not plain or spec.get("normalizer") or any(t["lstrip"] or t["rstrip"] or t["single_word"] for t in added):
        raise ValueError("the tokenizer must be byte-level BPE without normalizer or token-trimming options")
    return sorted((t["content"] for t in added), key=len, reverse=True)


def _unsure_signs() -> frozenset[str]:
    """Signs that ``re`` and the tokenizer may class differently; text with one is left to the tokenizer.

    They are numerals other than decimal digits, four separators, and the
    letters and numerals that are newer than Python's own Unicode tables.
    """
    signs = "".join(chr(c) for c in range(sys.maxunicode + 1) if not 0xD800 <= c < 0xE000)
    newer = (c for c in regex.findall(r"[\p{L}\p{N}]", signs) if unicodedata.category(c) == "Cn")
    return frozenset(newer) | {c for c in signs if c.isnumeric() and not c.isdecimal() or "\x1c" <= c <= "\x1f"}


def _segments(text: str, special: re.Pattern | None) -> tuple[list[str], int]:
    """The text between special strings, and how many special strings it has."""
    parts = special.split(text) if special else [text]
    return parts, len(parts) - 1


class Lengths(dict):
    """Tokens of each pre-token: the broadcast table, then a bounded cache that the tokenizer fills."""

    def __init__(self, tokenizer: Tokenizer, table: dict[str, int]):
        super().__init__(table)
        self.tokenizer, self.table = tokenizer, table

    def __missing__(self, piece: str) -> int:
        if len(self) >= len(self.table) + CACHE_SIZE:
            self.clear()
            self.update(self.table)
        n = len(self.tokenizer.encode(piece, add_special_tokens=False))
        if len(piece) <= 64:
            self[piece] = n
        return n


#: The lengths that all tasks of this Python process share, by the tokenizer's file.
_known: dict[str, Lengths] = {}


def _known_lengths(tokenizer_json: str, table: dict[str, int]) -> Lengths:
    if tokenizer_json not in _known:
        _known.clear()
        _known[tokenizer_json] = Lengths(Tokenizer.from_str(tokenizer_json), table)
    return _known[tokenizer_json]


def vocabulary_lengths(tokenizer: Tokenizer) -> dict[str, int]:
    """Tokens of each pre-token in the vocabulary."""
    pieces = {tokenizer.decode([i]) for i in tokenizer.get_vocab().values()}
    whole = [p for p in pieces if p.isascii() and PRE_TOKEN.fullmatch(p)]
    return {p: len(e) for p, e in zip(whole, tokenizer.encode_batch(whole, add_special_tokens=False), strict=True)}


def count_tokens(
    docs: DataFrame,
    tokenizer_json: str,
    id_col: str = "doc_id",
    text_col: str = "text",
    limit: int = 1024,
) -> DataFrame:
    """Count the tokens of each whole text as the tokenizer's library would.

    ``tokenizer_json`` is the content of the tokenizer's file. No begin, end or
    padding tokens are added; special strings inside a text count as one token.
    Returns one row per input row: the id, n_bytes (UTF-8), n_tokens and
    over_limit (more than ``limit`` tokens). Null and empty texts count 0.
    Repeated rows and null ids are kept; other columns are not returned.
    """
    strings = _special_strings(tokenizer_json)
    special = re.compile("|".join(map(re.escape, strings))) if strings else None
    table = vocabulary_lengths(Tokenizer.from_str(tokenizer_json))
    shared = docs.sparkSession.sparkContext.broadcast((tokenizer_json, table, _unsure_signs()))

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        spec, table, unsure = shared.value
        lengths = _known_lengths(spec, table)

        def size(text: str) -> int:
            parts, total = _segments(text, special)
            for block in (b for p in parts for b in _blocks(p)):
                if not block.isascii() and not unsure.isdisjoint(block):
                    total += len(lengths.tokenizer.encode(block, add_special_tokens=False))
                else:
                    total += sum(map(lengths.__getitem__, PRE_TOKEN.findall(block)))
            return total

        for batch in batches:
            n = pa.array([size(t.as_py() or "") for t in batch.column(1)], pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(2), n], ["id", "n_bytes", "n_tokens"])

    id_type = docs.schema[id_col].dataType.simpleString()
    rows = docs.select(
        F.col(id_col).alias("id"),
        F.col(text_col).alias("text"),
        F.coalesce(F.octet_length(text_col), F.lit(0)).cast("long").alias("n_bytes"),
    )
    return rows.mapInArrow(measure, f"id {id_type}, n_bytes long, n_tokens long").select(
        F.col("id").alias(id_col), "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit")
    )
