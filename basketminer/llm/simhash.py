"""Near-duplicate texts by SimHash fingerprints and a Gray-order hierarchical index.

A fingerprint has 64 bits; two texts are linked when their fingerprints differ
in at most ``max_distance`` bits, and linked texts form groups.

Links are found among distinct fingerprints only. Two fingerprints that differ
in d bits agree on at least one of d + 1 bands of bits, so the fingerprints
that share a band's bits meet in one cell. Inside a cell they are sorted by
Gray rank, which puts fingerprints with few differing bits side by side. Each
node of the index covers a run of that order and holds the bits that all its
members share; a pair of nodes whose shared bits already differ too often is
dropped with everything below it.

A band value held by very many fingerprints is divided again by bands of the
remaining bits. After four divisions at most 14 bits are free, so a cell's size
has a fixed bound whatever the data.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from basketminer.llm.documents import free_name
from basketminer.operators.components import connected_components
from basketminer.session import materialize

BITS = 64
HASH_SEED = 42
#: A band value with more fingerprints than this is divided by further bands.
CELL_LIMIT = 1 << 15
_DIVISIONS = 4
_FANOUT = 8
_PAIRS_AT_ONCE = 1 << 20
_SHINGLES_AT_ONCE = 1 << 16


def text_fingerprint(text: bytes | None, shingle_words: int = 3) -> int:
    """SimHash of one UTF-8 text as a signed 64-bit integer.

    A-Z is lower-cased, words are cut at ASCII white space, and each run of
    ``shingle_words`` words (all words, if there are fewer) votes with its
    XXH64. A bit is 1 if it is set in more than half of the hashes. A text
    without words, or a null, has fingerprint 0.
    """
    words = text.lower().split() if text else []
    if not words:
        return 0
    run = min(shingle_words, len(words))
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    n = len(words) - run + 1
    votes = np.zeros(BITS, np.int64)
    for i in range(0, n, _SHINGLES_AT_ONCE):
        m = min(n - i, _SHINGLES_AT_ONCE)
        parts = map(slice, starts[i : i + m].tolist(), ends[i + run - 1 : i + run - 1 + m].tolist())
        hashes = np.fromiter(map(xxh64_intdigest, map(joined.__getitem__, parts), repeat(HASH_SEED)), "<u8", m)
        bits = np.unpackbits(hashes.view(np.uint8).reshape(m, 8), axis=1, bitorder="little")
        votes += bits.sum(axis=0, dtype=np.uint32)
    return int(np.packbits(2 * votes > n, bitorder="little").view("<i8")[0])


def fingerprint(text: Column, shingle_words: int = 3) -> Column:
    """Column form of :func:`text_fingerprint`; never null."""

    @F.arrow_udf("long")
    def simhash(texts: pa.Array) -> pa.Array:
        return pa.array((text_fingerprint(t.as_py(), shingle_words) for t in texts.cast(pa.binary())), pa.int64())

    return simhash(text)


def gray_rank(values: np.ndarray) -> np.ndarray:
    """Position of each 64-bit value in the reflected binary Gray order."""
    ranks = values.copy()
    for shift in (1, 2, 4, 8, 16, 32):
        ranks ^= ranks >> np.uint64(shift)
    return ranks


def _join_labels(labels: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Merge the groups of each pair (a, b); a group's label is its smallest position."""
    while True:
        la, lb = labels[a], labels[b]
        apart = la != lb
        if not apart.any():
            return
        a, b, la, lb = a[apart], b[apart], la[apart], lb[apart]
        to = np.arange(len(labels))
        np.minimum.at(to, np.maximum(la, lb), np.minimum(la, lb))
        while not np.array_equal(to, up := to[to]):
            to = up
        labels[:] = to[labels]


def near_groups(values: np.ndarray, max_distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Group distinct fingerprints that chains of near pairs connect.

    Returns the fingerprints in Gray order and, for each, the position of its
    group's first member. Memory stays bounded: node pairs are followed depth
    first, a fixed number at a time.
    """
    values = np.unique(values.astype(np.uint64))
    values = values[np.argsort(gray_rank(values))]
    labels = np.arange(len(values))
    # Per level, from the leaves up: the first leaf of each node, and the AND and OR of its members.
    levels = [(labels.copy(), values, values)]
    while len(levels[-1][0]) > _FANOUT:
        firsts, ands, ors = levels[-1]
        cut = np.arange(0, len(firsts), _FANOUT)
        levels.append((firsts[cut], np.bitwise_and.reduceat(ands, cut), np.bitwise_or.reduceat(ors, cut)))

    def near(level: int, i: np.ndarray, j: np.ndarray) -> np.ndarray:
        _, ands, ors = levels[level]
        unshared = (ands[i] ^ ors[i]) | (ands[j] ^ ors[j])
        return np.bitwise_count((ands[i] ^ ands[j]) & ~unshared) <= max_distance

    top = len(levels) - 1
    i, j = np.triu_indices(len(levels[top][0]))
    keep = near(top, i, j)
    stack = [(top, i[keep], j[keep])]
    step = np.arange(_FANOUT)
    while stack:
        level, i, j = stack.pop()
        if level == 0:
            _join_labels(labels, i, j)
            continue
        if len(i) > (most := _PAIRS_AT_ONCE // _FANOUT**2):
            stack.append((level, i[most:], j[most:]))
            i, j = i[:most], j[:most]
        # Nodes that already lie in one group need no further look.
        firsts = levels[level][0]
        low, high = np.minimum.reduceat(labels, firsts), np.maximum.reduceat(labels, firsts)
        apart = (np.minimum(low[i], low[j]) != np.maximum(high[i], high[j]))
        i, j = i[apart], j[apart]
        below = len(levels[level - 1][0])
        a = np.repeat(i[:, None] * _FANOUT + step, _FANOUT, axis=1).ravel()
        b = np.tile(j[:, None] * _FANOUT + step, (1, _FANOUT)).ravel()
        real = (a <= b) & (a < below) & (b < below)
        a, b = a[real], b[real]
        keep = near(level - 1, a, b)
        if keep.any():
            stack.append((level - 1, a[keep], b[keep]))
    return values, labels


def _bands(free: int, parts: int) -> list[int]:
    """Divide the bits set in ``free`` into ``parts`` masks of nearly equal size."""
    bits = [b for b in range(BITS) if free >> b & 1]
    return [sum(1 << b for b in bits[k * len(bits) // parts : (k + 1) * len(bits) // parts]) for k in range(parts)]


def _signed(mask: int) -> int:
    return mask - (1 << BITS) if mask >> (BITS - 1) else mask


def _cells(distinct: DataFrame, max_distance: int, limit: int) -> DataFrame:
    """Rows (fp, mask, value): fingerprints that agree with others on the bits of a mask."""
    masks, rows, done = [0], distinct.withColumn("mask", F.lit(0).cast("long")), None
    for division in range(_DIVISIONS):
        finer = {m: [m | band for band in _bands(~m & (1 << BITS) - 1, max_distance + 1)] for m in masks}
        choice = F.create_map(
            *(x for m, more in finer.items() for x in (F.lit(_signed(m)), F.array(*(F.lit(_signed(k)) for k in more))))
        )
        rows = rows.select("fp", F.explode(choice[F.col("mask")]).alias("mask"))
        rows = rows.withColumn("value", F.col("fp").bitwiseAND(F.col("mask")))
        large = materialize(rows.groupBy("mask", "value").count().where(F.col("count") > limit).drop("count"))
        if division == _DIVISIONS - 1 or large.isEmpty():
            return rows if done is None else done.union(rows)
        small = rows.join(large, ["mask", "value"], "left_anti").select("fp", "mask", "value")
        done = small if done is None else done.union(small)
        rows = materialize(rows.join(large, ["mask", "value"], "left_semi").select("fp", "mask"))
        masks = [k for more in finer.values() for k in more]
    raise AssertionError("unreachable")


def near_links(distinct: DataFrame, max_distance: int = 2, cell_limit: int = CELL_LIMIT) -> DataFrame:
    """Links (a, b) that connect all fingerprints at ``max_distance`` bits or fewer.

    ``distinct`` has one long column ``fp`` without repeats. The links are a
    spanning forest of each cell, so a dense group of n gives n - 1 links and
    not all its pairs, while everything connected stays connected.
    """
    cells = _cells(distinct, max_distance, cell_limit)
    n_cells = max(1, distinct.count() * (max_distance + 1) * 2 // cell_limit)

    def search(cell: pd.DataFrame) -> pd.DataFrame:
        values, labels = near_groups(cell["fp"].to_numpy().view(np.uint64), max_distance)
        linked = labels != np.arange(len(labels))
        return pd.DataFrame({"a": values[linked].view(np.int64), "b": values[labels[linked]].view(np.int64)})

    return (
        cells.select("fp", F.pmod(F.xxhash64("mask", "value"), F.lit(n_cells)).alias("cell"))
        .groupBy("cell")
        .applyInPandas(search, "a long, b long")
    )


def simhash_groups(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle_words: int = 3,
    max_distance: int = 2,
    cell_limit: int = CELL_LIMIT,
) -> DataFrame:
    """Group near-duplicate documents.

    Returns one row per input row: the id, ``fingerprint`` (16 lowercase hex
    digits) and ``component_id``, the smallest id in the document's group.
    Null, empty and blank texts have fingerprint zero and group like any other.
    Repeated rows fall in one group. Rows without an id get the smallest id of
    their group, or null if no member has one. Other columns are not returned.
    An empty table gives an empty result.
    """
    own = materialize(docs.select(F.col(id_col).alias("id"), fingerprint(F.col(text_col), shingle_words).alias("fp")))
    distinct = materialize(own.groupBy("fp").agg(F.min("id").alias("least")))
    reach = connected_components(near_links(distinct.select("fp"), max_distance, cell_limit))
    rooted = distinct.join(reach, distinct["fp"] == reach["node"], "left").select(
        "fp", "least", F.coalesce("component", "fp").alias("root")
    )
    groups = rooted.groupBy("root").agg(F.min("least").alias("component_id"))
    named = rooted.join(groups, "root").select("fp", "component_id")
    return own.join(named, "fp").select(
        F.col("id").alias(id_col), F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Keep the document with the smallest id of each group, with all its columns.

    Of rows that repeat an id one is kept. Rows without an id are all kept,
    since no group can name them.
    """
    groups = simhash_groups(docs, id_col, text_col, shingle_words, max_distance)
    name = free_name(docs.columns, "kept_id")
    kept = groups.where(F.col(id_col) == F.col("component_id")).select(F.col(id_col).alias(name)).distinct()
    once = docs.join(kept, docs[id_col] == kept[name], "left_semi").dropDuplicates([id_col])
    return once.unionByName(docs.where(F.col(id_col).isNull()))
