"""Ranked lexical search over posting lists in blocks of similar documents.

A document's score is the sum of what the query's terms weigh in it. Each term's
posting list is cut into blocks of documents that resemble one another, and a block
keeps the greatest weight that each term has in it. Their sum over a query's terms
bounds every score in the block, so a block is skipped when that bound stays
below the scores found already, and results are those of a full search.

Spark counts terms over all documents, then every task indexes and searches the
documents it reads, a bounded number at a time. Only the best of each task meet.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketminer.session import materialize

#: Signs that end a term become blanks, and A-Z lower case; UTF-8 bytes above ASCII belong to terms.
_TERM_SIGNS = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).lower()
#: Queries that the texts are read for at once; more are dealt to several passes.
QUERIES_AT_ONCE = 1 << 10
#: Postings of a block, about, and weights that an index in memory holds at most.
BLOCK = 32
CELLS = 1 << 23
_SKETCH = 16
#: Parts in which an item's best documents are ranked first.
_PARTS = 64
#: Stands for a null id, so that it comes last.
_LAST = (1 << 63) - 1
#: What tasks report: the query's id as text, and a document with its score.
FOUND = "item string, id long, score long"


def terms(text: bytes | None) -> list[bytes]:
    """The runs of letters, digits and signs above ASCII, with A-Z in lower case."""
    return (text or b"").translate(_TERM_SIGNS).split()


def term_counts(docs: DataFrame, vocabulary: dict[bytes, int], id_col: str, text_col: str) -> DataFrame:
    """(id, n, terms, counts) of every document: all its terms, and how often it has those of the vocabulary."""
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        places = shared.value
        for batch in batches:
            lengths, found = [], []
            for text in batch.column(1).cast(pa.binary()):
                all_terms = terms(text.as_py())
                held = Counter(map(places.get, all_terms))
                held.pop(None, None)
                lengths.append(len(all_terms))
                found.append(held)
            ends = pa.array(np.concatenate(([0], np.cumsum([len(h) for h in found]))), pa.int32())
            keys, counts = (pa.array([v for h in found for v in part(h)], pa.int32()) for part in (dict.keys, dict.values))
            lists = [pa.ListArray.from_arrays(ends, values) for values in (keys, counts)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(lengths, pa.int64()), *lists], ["id", "n", "terms", "counts"])

    rows = docs.select(F.col(id_col).cast("long"), F.col(text_col))
    return rows.mapInArrow(count, "id long, n long, terms array<int>, counts array<int>")


@dataclass
class Queries:
    """Query items with their terms as places in one order, the rarest first, and every term's weight."""

    items: list
    terms: list[np.ndarray]
    weights: np.ndarray
    #: For each term, the terms from itself on that share a query with it, and where a query's terms stand among them.
    partners: list[np.ndarray]
    places: list[list[np.ndarray]]

    @classmethod
    def of(cls, items: dict, rank: dict[bytes, int], weights: np.ndarray) -> Queries:
        found = [np.array(sorted(rank[t] for t in held if t in rank), np.int64) for held in items.values()]
        together: list[set[int]] = [set() for _ in weights]
        for held in found:
            for i, t in enumerate(held.tolist()):
                together[t].update(held[i:].tolist())
        partners = [np.array(sorted(p), np.int64) for p in together]
        places = [[np.searchsorted(partners[t], held[i:]) for i, t in enumerate(held.tolist())] for held in found]
        return cls(list(items), found, weights, partners, places)


class BlockIndex:
    """Posting lists of some documents, in blocks with the greatest weight of each term."""

    def __init__(self, queries: Queries, ids: np.ndarray, owners: np.ndarray, at: np.ndarray, weights: np.ndarray):
        """``owners``, ``at`` and ``weights`` have the document, the term and the weight of each posting."""
        self.queries, self.ids = queries, ids
        self.table = np.zeros((len(ids), len(queries.weights)), np.int64)
        self.table[owners, at] = weights
        self.greatest = self.table.max(0, initial=0)
        # Documents are compared by random projections of their weights.
        axes = np.random.default_rng(5).normal(size=(len(queries.weights), _SKETCH))
        sketch = np.column_stack([np.bincount(owners, weights * axes[at, i], len(ids)) for i in range(_SKETCH)])
        sketch /= np.maximum(np.linalg.norm(sketch, axis=1, keepdims=True), 1e-9)
        order = np.argsort(at, kind="stable")
        cuts = np.searchsorted(at[order], np.arange(len(queries.weights) + 1))
        self.blocks = [self._cut(t, owners[order[cuts[t] : cuts[t + 1]]], sketch) for t in range(len(queries.weights))]

    def _cut(self, term: int, listed: np.ndarray, sketch: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray] | None:
        """A posting list in blocks: the documents, where blocks start, and their greatest weights."""
        if not len(listed):
            return None
        starts = np.zeros(1, np.int64)
        if len(listed) > BLOCK:
            nearest = (sketch[listed] @ sketch[listed[::BLOCK]].T).argmax(1)
            order = np.argsort(nearest, kind="stable")
            listed, nearest = listed[order], nearest[order]
            starts = np.flatnonzero(np.diff(nearest, prepend=-1))
        return listed, starts, np.maximum.reduceat(self.table[np.ix_(listed, self.queries.partners[term])], starts)

    def search(self, query: int, best: tuple[np.ndarray, np.ndarray], k: int) -> tuple[np.ndarray, np.ndarray]:
        """Take this index's documents into the (scores, ids) of the ``k`` best so far, greatest score and least id first.

        Lists are read from the rarest term on. A document that is first met in a list has none of
        the terms before it, so bounds count the terms from there on only.
        """
        held = self.queries.terms[query]
        left = np.cumsum(self.greatest[held][::-1])[::-1]
        seen = np.zeros(len(self.ids), bool)
        for i, term in enumerate(held.tolist()):
            least = best[0][-1] if len(best[0]) == k else 1
            if left[i] < least:
                break
            if (blocks := self.blocks[term]) is None:
                continue
            listed, starts, greatest = blocks
            is_open = greatest[:, self.queries.places[query][i]].sum(1) >= least
            if not is_open.any():
                continue
            met = listed[np.repeat(is_open, np.diff(starts, append=len(listed)))]
            met = met[~seen[met]]
            seen[met] = True
            scores = self.table[np.ix_(met, held)].sum(1)
            fit = scores >= least
            scores, ids = np.concatenate((best[0], scores[fit])), np.concatenate((best[1], self.ids[met[fit]]))
            first = np.lexsort((ids, -scores))[:k]
            best = scores[first], ids[first]
        return best


def _term_weights(found: DataFrame, vocabulary: dict[bytes, int]) -> tuple[int, int, dict[int, int]]:
    """Documents with a term, terms of all documents, and the documents that hold each term of the vocabulary."""
    total, length = found.agg(F.count_if(F.col("n") > 0), F.coalesce(F.sum("n"), F.lit(0))).first()
    holding = found.select(F.explode("terms").alias("term")).groupBy("term").count().collect()
    return total, length, {r["term"]: r["count"] for r in holding}


def _search_block(docs: DataFrame, items: dict, k: int, id_col: str, text_col: str) -> DataFrame:
    """The best of each task's documents for some queries, given as the terms of each id."""
    vocabulary = {t: i for i, t in enumerate(sorted(set().union(*items.values())))}
    found = materialize(term_counts(docs, vocabulary, id_col, text_col))
    total, length, holding = _term_weights(found, vocabulary)
    ordered = sorted(holding, key=lambda t: (holding[t], t))
    weights = np.array([math.floor(1000 * math.log((2 * total + 2) / (2 * holding[t] + 1))) for t in ordered], np.int64)
    names = list(vocabulary)
    queries = Queries.of(items, {names[t]: i for i, t in enumerate(ordered)}, weights)
    place = np.full(len(vocabulary), -1)
    place[ordered] = np.arange(len(ordered))
    shared = docs.sparkSession.sparkContext.broadcast((queries, place))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        asked, places = shared.value
        best = [(np.empty(0, np.int64), np.empty(0, np.int64))] * len(asked.items)
        rows = max(BLOCK, CELLS // max(1, len(asked.weights)))
        for batch in batches:
            for start in range(0, batch.num_rows, rows):
                ids, n, at, counts = batch.slice(start, rows).columns
                owners = np.repeat(np.arange(len(ids)), np.diff(at.offsets.to_numpy()))
                at, times = places[at.flatten().to_numpy()], counts.flatten().to_numpy().astype(np.int64)
                damping = 50 + 50 * n.to_numpy() * total // max(1, length)
                gained = asked.weights[at] * (1_000_000_000 * times // (1000 * times + 20 * damping[owners]))
                index = BlockIndex(asked, ids.fill_null(_LAST).to_numpy(), owners, at, gained)
                best = [index.search(q, b, k) for q, b in enumerate(best)]
        for item, (scores, ids) in zip(asked.items, best, strict=True):
            if len(ids):
                names = pa.array([item] * len(ids), pa.string())
                yield pa.RecordBatch.from_arrays([names, pa.array(ids), pa.array(scores)], ["item", "id", "score"])

    return found.where(F.size("terms") > 0).mapInArrow(search, FOUND)


def search_documents(
    docs: DataFrame,
    queries: DataFrame,
    k: int = 50,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    query_id_col: str = "item_id",
    query_text_col: str = "text",
) -> DataFrame:
    """The ``k`` documents with the highest score above 0 for every query.

    A term weighs more the fewer documents hold it, and counts less for each repeat
    and in long documents; scores are whole numbers. Returns the query's id, ``rank``
    from 1, the document's id (a whole number) and ``score``; equal scores go by the
    document's id, nulls last. Null and empty texts match nothing. Query rows with
    one id make one query. Repeated documents are listed each. Other columns are ignored.
    """
    asked = queries.select(F.col(query_id_col).cast("string").alias("item"), F.col(query_text_col).alias("text"))
    passes = max(1, -(-asked.count() // QUERIES_AT_ONCE))
    found = docs.sparkSession.createDataFrame([], FOUND)
    for part in range(passes):
        items: dict = {}
        for r in asked.where(F.pmod(F.xxhash64("item"), F.lit(passes)) == part).collect():
            items.setdefault(r["item"], set()).update(terms((r["text"] or "").encode()))
        if any(items.values()):
            found = found.unionByName(_search_block(docs, items, k, id_col, text_col))
    highest = [F.desc("score"), F.col("id")]
    found = found.withColumn("part", F.pmod(F.xxhash64("id"), F.lit(_PARTS)))
    found = found.withColumn("rank", F.row_number().over(Window.partitionBy("item", "part").orderBy(*highest))).where(F.col("rank") <= k)
    found = found.withColumn("rank", F.row_number().over(Window.partitionBy("item").orderBy(*highest))).where(F.col("rank") <= k)
    item = F.col("item").cast(queries.schema[query_id_col].dataType).alias(query_id_col)
    return found.select(item, "rank", F.nullif("id", F.lit(_LAST)).alias(id_col), "score")
