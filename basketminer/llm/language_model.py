"""Text scores from a log-bilinear language model trained by noise-contrastive estimation.

The model predicts a token from the two before it: each context word's vector is
scaled by its position, their sum is the predicted vector, and a token's score is
that vector times its own, plus a bias. Every word that the table has room for has
vectors of its own. The others are dealt by a hash to many classes that have
vectors, inside which their corpus counts share out the probability.

Words and classes together are the model's units. They are grouped by frequency,
and a unit's probability is that of its group times that of the unit within the
group. Both steps are normalised over a few hundred scores, so every text gets a
true probability at little cost.

Training runs in the tasks that read the texts: each task takes gradient steps
over all its texts from the same starting point, and the parameters are
averaged, each unit's weighted by how often a task read it.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import accumulate, repeat
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketminer.session import materialize

#: Words with vectors of their own, at most; every task holds them. The counts of rarer words are joined.
TABLE_SIZE = 1 << 16
#: Classes of the rarer words, at most, and the words that a class has at least, about.
MAX_CLASSES = 1 << 12
WORDS_PER_CLASS = 16
#: The first units; the classes follow, then the words of the table.
END, BEGIN = 0, 1
_FIRST_CLASS = 2
#: The token after the last word of a text. No word is empty.
END_TOKEN = ""
DIMENSIONS = 16
NOISE = 32
LEARNING_RATE = 0.2
_BATCH = 1024
#: Rows of a matrix product in training. Larger ones wake more BLAS threads, which cost more time than they save.
_PRODUCT_ROWS = 500
_FLUSH = 1 << 18
_SCORES_AT_ONCE = 1 << 15
#: Scores whose exponentials, and sums of them, stay within 32-bit floats.
_SAFE_SCORE = 70
#: Units whose parameters travel as one row.
_BLOCK = 256


def corpus_counts(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """(token, n) over all texts: words with A-Z lower-cased, and one end for each text.

    Tasks add up their counts first and pass them on whenever they hold many
    distinct tokens, so memory is bounded and a very common word moves as a few rows.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter[bytes] = Counter()

        def flush() -> pa.RecordBatch:
            tokens = pa.array(seen.keys(), pa.binary()).cast(pa.string())
            return pa.RecordBatch.from_arrays([tokens, pa.array(seen.values(), pa.int64())], ["token", "n"])

        for batch in batches:
            for text in batch.column(0).cast(pa.binary()):
                seen.update((text.as_py() or b"").lower().split())
                seen[END_TOKEN.encode()] += 1
                if len(seen) > _FLUSH:
                    yield flush()
                    seen.clear()
        yield flush()

    counts = docs.select(text_col).mapInArrow(count, "token string, n long")
    return counts.groupBy("token").agg(F.sum("n").alias("n"))


@dataclass
class Vocabulary:
    """Corpus totals, the units of the table's words, the counts of all units, and the distinct words of each class."""

    total: int
    distinct: int
    table: dict[bytes, int]
    counts: np.ndarray
    class_words: np.ndarray

    @classmethod
    def of(cls, counts: DataFrame) -> Vocabulary:
        total, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
        # Whole levels of counts go into the table while it has room, so the driver gets no more than it holds.
        level = F.floor(8 * F.log2("n"))
        sizes = sorted(counts.groupBy(level.alias("level")).count().collect(), reverse=True)
        room = [r.level for r, held in zip(sizes, accumulate(r["count"] for r in sizes), strict=True) if held <= TABLE_SIZE]
        in_table = (level >= min(room, default=1 << 30)) | (F.col("token") == END_TOKEN)
        top = counts.where(in_table).collect()
        ordered = sorted((r for r in top if r.token != END_TOKEN), key=lambda r: (-r.n, r.token))
        classes = max(1, min(MAX_CLASSES, (distinct - len(top)) // WORDS_PER_CLASS))
        class_counts, class_words = np.zeros(classes), np.zeros(classes)
        rare = counts.where(~in_table).groupBy((F.crc32("token") % classes).alias("at"))
        for r in rare.agg(F.sum("n").alias("n"), F.count("*").alias("words")).collect():
            class_counts[r["at"]], class_words[r["at"]] = r.n, r.words
        end = sum(r.n for r in top if r.token == END_TOKEN)
        return cls(
            total,
            distinct,
            {r.token.encode(): i for i, r in enumerate(ordered, _FIRST_CLASS + classes)},
            np.concatenate(([end, 0], class_counts, [r.n for r in ordered])),
            class_words,
        )

    def is_class(self, units: np.ndarray) -> np.ndarray:
        """Which units are classes: their words aren't in the table."""
        return (units >= _FIRST_CLASS) & (units < _FIRST_CLASS + len(self.class_words))

    def base_log10(self) -> np.ndarray:
        """log10 probability of each unit's token among all tokens; 0 for classes, whose words are joined."""
        found = np.log10((self.counts + 0.5) / (self.total + 0.5 * (self.distinct + 1)))
        return np.where(self.is_class(np.arange(len(found))), 0.0, found)

    def class_log10(self) -> np.ndarray:
        """For each class, what log10(n + 0.5) of a word seen n times lacks to its log10 probability in the class; else 0."""
        found = np.zeros(len(self.counts))
        classes = slice(_FIRST_CLASS, _FIRST_CLASS + len(self.class_words))
        found[classes] = -np.log10(self.counts[classes] + 0.5 * (self.class_words + 1))
        return found

    def shares(self) -> np.ndarray:
        """Corpus share of each unit; no unit has none, but for the begin."""
        n = self.counts + 0.5
        n[BEGIN] = 0
        return n / n.sum()

    def tokens(self, text: bytes | None) -> tuple[list[bytes], np.ndarray]:
        """The words of a text, and their units with the end's."""
        words = (text or b"").lower().split()
        found = np.fromiter(map(self.table.get, words, repeat(-1)), np.int64, len(words))
        for i in np.flatnonzero(found < 0).tolist():
            found[i] = _FIRST_CLASS + crc32(words[i]) % len(self.class_words)
        return words, np.append(found, END)


class LogBilinear:
    """The model's parameters, one row for each unit, then for each group, then the position scales.

    A row holds a context vector, a token vector and a bias; groups use no context
    vector. By falling share, group k has the units from k * k on, 2 * k + 1 of
    them, so that common units stand in small groups.
    """

    def __init__(self, shares: np.ndarray):
        start = np.random.default_rng(11)
        self.shares, self.units = shares, len(shares)
        self.ranked = np.argsort(-shares, kind="stable")[: np.count_nonzero(shares)]
        rank = np.zeros(self.units, np.int64)
        rank[self.ranked] = np.arange(len(self.ranked))
        self.group = np.sqrt(rank).astype(np.int64)
        self.place = rank - self.group**2
        self.groups = int(self.group.max()) + 1
        self.output_shares = np.concatenate((shares, np.bincount(self.group, shares, self.groups)))
        self.rows = start.normal(0, 0.1, (self.units + self.groups + 1, 2 * DIMENSIONS + 1)).astype(np.float32)
        self.rows[:-1, -1] = np.log(np.maximum(self.output_shares, 1e-30))
        self.rows[-1] = 1

    def predicted(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        """The predicted vectors after each pair of context units."""
        scale = self.rows[-1, :-1].reshape(2, DIMENSIONS)
        return scale[0] * self.rows[first, :DIMENSIONS] + scale[1] * self.rows[second, :DIMENSIONS]

    def train(self, chunks: Iterable[np.ndarray]) -> np.ndarray:
        """One pass of Adagrad over texts, given as units that start with two begins; returns how often each row was read."""
        random, reach = np.random.default_rng(13), np.cumsum(self.shares)
        read = np.zeros(len(self.rows))
        log_noise = np.log(NOISE * np.maximum(self.output_shares, 1e-30)).astype(np.float32)
        # Context and token vectors are held apart here, so that fetching one doesn't fetch the other.
        contexts, outputs = (np.ascontiguousarray(part) for part in (self.rows[:, :DIMENSIONS], self.rows[:, DIMENSIONS:]))
        scale = self.rows[-1, :-1].reshape(2, DIMENSIONS).copy()
        past = {id(table): np.full_like(table, 1e-2) for table in (contexts, outputs, scale)}

        def climb(table: np.ndarray, rows: list[np.ndarray], gradients: list[np.ndarray], n: int) -> None:
            at, which = np.unique(np.concatenate(rows), return_inverse=True)
            parts = np.concatenate(gradients)
            width = parts.shape[1]
            cells = (which[:, None] * width + np.arange(width)).ravel()
            gradient = np.bincount(cells, parts.ravel(), len(at) * width).reshape(-1, width).astype(np.float32)
            gradient /= math.sqrt(n)
            sums = past[id(table)].take(at, 0) + gradient**2
            past[id(table)][at] = sums
            table[at] = table.take(at, 0) + LEARNING_RATE * gradient / np.sqrt(sums)

        for chunk in chunks:
            places = np.flatnonzero(chunk != BEGIN)
            read[: self.units] += np.bincount(chunk, minlength=self.units)
            read[self.units : -1] += np.bincount(self.group[chunk[places]], minlength=self.groups)
            read[-1] += len(places)
            for at in np.array_split(places, max(1, len(places) // _BATCH)):
                if not len(at):
                    continue
                before, unit = (chunk[at - 2], chunk[at - 1]), chunk[at]
                vectors = [contexts.take(c, 0) for c in before]
                pieces = [slice(i, i + _PRODUCT_ROWS) for i in range(0, len(at), _PRODUCT_ROWS)]
                drawn = np.searchsorted(reach, random.random(NOISE) * reach[-1], side="right")
                guess, pull, rows, gradients = scale[0] * vectors[0] + scale[1] * vectors[1], 0, [], []
                # NCE: tell the true unit, and the true group, from NOISE draws, which the whole batch shares.
                for true, noise in ((unit, drawn), (self.units + self.group[unit], self.units + self.group[drawn])):
                    own, other = outputs.take(true, 0), outputs.take(noise, 0)
                    up = 1 / (1 + np.exp(np.einsum("ij,ij->i", guess, own[:, :-1]) + own[:, -1] - log_noise[true]))
                    down = np.concatenate([guess[p] @ -other[:, :-1].T for p in pieces])
                    down -= other[:, -1] - log_noise[noise]
                    down = np.divide(-1, np.add(np.exp(down, out=down), 1, out=down), out=down)
                    pull = pull + up[:, None] * own[:, :-1] + np.concatenate([down[p] @ other[:, :-1] for p in pieces])
                    rows += [true, noise]
                    drift = sum(down[p].T @ guess[p] for p in pieces)
                    gradients += [np.column_stack((up[:, None] * guess, up)), np.column_stack((drift, down.sum(0)))]
                turn = np.concatenate([np.einsum("ij,ij->j", pull, v)[None] for v in vectors])
                climb(outputs, rows, gradients, len(at))
                climb(contexts, list(before), [scale[0] * pull, scale[1] * pull], len(at))
                climb(scale, [np.arange(2)], [turn], len(at))
        self.rows[:] = np.column_stack((contexts, outputs))
        self.rows[-1, :-1] = scale.ravel()
        return read

    def _log_share(self, guess: np.ndarray, outputs: np.ndarray, chosen: np.ndarray) -> np.ndarray:
        """Log-probability of the chosen one of some output rows, for each predicted vector."""
        own, found = self.rows[outputs, DIMENSIONS:], np.empty(len(guess))
        # The bias is the weight of one more dimension, in which every guess is 1.
        guess, vectors = np.column_stack((guess, np.ones(len(guess), np.float32))), np.ascontiguousarray(own.T)
        # No score is beyond this, so most need no look at their sizes.
        bound = (np.linalg.norm(guess[:, :-1], axis=1).max(initial=0) * np.linalg.norm(own[:, :-1], axis=1) + np.abs(own[:, -1])).max()
        step = max(1, _SCORES_AT_ONCE // len(own))
        for i in range(0, len(guess), step):
            scores = guess[i : i + step] @ vectors
            if bound >= _SAFE_SCORE and not -_SAFE_SCORE < scores.min() <= scores.max() < _SAFE_SCORE:
                scores -= scores.max(1, keepdims=True)
            true = scores[np.arange(len(scores)), chosen[i : i + step]]
            found[i : i + step] = true - np.log(np.exp(scores, out=scores).sum(1))
        return found

    def log10(self, chunk: np.ndarray) -> np.ndarray:
        """For each unit that isn't a begin, its log10 probability after the two before it."""
        at = np.flatnonzero(chunk != BEGIN)
        guess, true = self.predicted(chunk[at - 2], chunk[at - 1]), chunk[at]
        group = self.group[true]
        found = self._log_share(guess, np.arange(self.units, self.units + self.groups), group)
        order = np.argsort(group, kind="stable")
        for same in np.split(order, np.flatnonzero(np.diff(group[order])) + 1):
            k = group[same[0]]
            found[same] += self._log_share(guess[same], self.ranked[k * k : (k + 1) ** 2], self.place[true[same]])
        return found / math.log(10)


def train_model(docs: DataFrame, vocabulary: Vocabulary, text_col: str = "text") -> LogBilinear:
    """Train on every text; the tasks' parameters meet as one weighted average."""
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)
    width = 2 * DIMENSIONS + 1

    def record(blocks: list[int], values: list[np.ndarray]) -> pa.RecordBatch:
        packed = [v.astype(np.float32).tobytes() for v in values]
        return pa.RecordBatch.from_arrays([pa.array(blocks, pa.int32()), pa.array(packed, pa.binary())], ["block", "rows"])

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The task's parameters, each row with how often it was read."""
        known = shared.value

        def chunks() -> Iterator[np.ndarray]:
            held, size = [], 0
            for batch in batches:
                for text in batch.column(0).cast(pa.binary()):
                    held += [[BEGIN, BEGIN], known.tokens(text.as_py())[1]]
                    size += len(held[-1])
                    if size > 1 << 20:
                        yield np.concatenate(held)
                        held, size = [], 0
            if held:
                yield np.concatenate(held)

        model = LogBilinear(known.shares())
        read = model.train(chunks())
        if read.any():
            rows = np.column_stack((model.rows, read))
            starts = range(0, len(rows), _BLOCK)
            yield record([i // _BLOCK for i in starts], [rows[i : i + _BLOCK] for i in starts])

    def average(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for block, packed in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                rows = np.frombuffer(packed.as_py(), np.float32).reshape(-1, width + 1).astype(np.float64)
                rows[:, :-1] *= rows[:, -1:]
                sums[block] = sums.get(block, 0) + rows
        yield record(list(sums), [np.column_stack((v[:, :-1] / np.maximum(v[:, -1:], 1), v[:, -1])) for v in sums.values()])

    fields = "block int, rows binary"
    means = docs.select(text_col).mapInArrow(fit, fields).repartition("block").mapInArrow(average, fields).toArrow()
    model = LogBilinear(vocabulary.shares())
    for block, packed in zip(means["block"].to_pylist(), means["rows"].to_pylist(), strict=True):
        rows = np.frombuffer(packed, np.float32).reshape(-1, width + 1)
        # What no task has read stays as it starts.
        own = model.rows[block * _BLOCK : (block + 1) * _BLOCK]
        own[...] = np.where(rows[:, -1:] > 0, rows[:, :-1], own)
    return model


def score_texts(
    docs: DataFrame, learns: Column, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Score every whole text, learning from the rows where ``learns`` is true.

    Returns one row per input row: the id, ``held_out`` (not learned from),
    ``n_tokens`` (words and one end), ``n_known`` (tokens seen in training),
    ``train_tokens``, ``base_score`` (log10 probability by smoothed corpus
    counts) and ``score`` (log10 probability by the model). Null and empty
    texts consist of the end alone. Repeated rows are scored like any other.
    With nothing to learn from, every token is unknown and scores are finite.
    """
    training = docs.where(learns)
    counts = materialize(corpus_counts(training, text_col))
    vocabulary = Vocabulary.of(counts)
    model = train_model(training, vocabulary, text_col)
    shared = docs.sparkSession.sparkContext.broadcast((vocabulary, model))
    fields = {"row": pa.int64(), "token": pa.string(), "n": pa.int64(), "known": pa.int64(), "base": pa.float64(), "score": pa.float64()}

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """One row for each text, and one for each of its tokens that the table lacks."""
        known, scorer = shared.value
        # Words that the table lacks are counted by their class here; the parts that need their counts are joined.
        base, in_class = known.base_log10(), known.class_log10()
        is_seen = ((known.counts > 0) & ~known.is_class(np.arange(len(known.counts)))).astype(np.int64)

        def record(*columns) -> pa.RecordBatch:
            missing = [pa.nulls(len(columns[0]), t) for t in list(fields.values())[len(columns) :]]
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, fields.values())] + missing, list(fields))

        def text_sums(ids: list[int], texts: list[np.ndarray]) -> pa.RecordBatch:
            at = np.concatenate([part for text in texts for part in ((BEGIN, BEGIN), text)])
            scores, at = scorer.log10(at), at[at != BEGIN]
            lengths = np.fromiter(map(len, texts), np.int64, len(texts))
            starts = np.cumsum(lengths) - lengths
            sums = (np.add.reduceat(values, starts) for values in (is_seen[at], base[at], scores + in_class[at]))
            return record(ids, [f" {i}" for i in ids], lengths, *sums)

        ids, texts, size = [], [], 0
        owners, others, times = [], [], []
        for batch in batches:
            for row, text in zip(batch.column(0).to_pylist(), batch.column(1).cast(pa.binary()), strict=True):
                words, found = known.tokens(text.as_py())
                lacking = Counter(words[i] for i in np.flatnonzero(known.is_class(found)).tolist())
                owners.extend(repeat(row, len(lacking)))
                others.extend(lacking)
                times.extend(lacking.values())
                ids.append(row)
                texts.append(found)
                size += len(found)
                if size > _FLUSH:
                    yield text_sums(ids, texts)
                    yield record(owners, pa.array(others, pa.binary()).cast(pa.string()), times)
                    ids, texts, size = [], [], 0
                    owners, others, times = [], [], []
        if ids:
            yield text_sums(ids, texts)
            yield record(owners, pa.array(others, pa.binary()).cast(pa.string()), times)

    rows = docs.select(
        F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("id"), (~learns).alias("held_out"), F.col(text_col).alias("text")
    )
    parts = rows.select("row", "text").mapInArrow(score, "row long, token string, n long, known long, base double, score double")
    seen = counts.select("token", F.col("n").alias("c"))
    c = F.coalesce("c", F.lit(0))
    is_text = F.col("known").isNotNull()

    smoothed = F.col("n") * F.log10(c + 0.5)
    base = smoothed - F.col("n") * math.log10(vocabulary.total + 0.5 * (vocabulary.distinct + 1))

    sums = (
        parts.join(seen, "token", "left")
        .groupBy("row")
        .agg(
            F.sum(F.when(is_text, F.col("n"))).alias("n_tokens"),
            F.sum(F.when(is_text, F.col("known")).when(c > 0, F.col("n")).otherwise(0)).alias("n_known"),
            F.sum(F.when(is_text, F.col("base")).otherwise(base)).alias("base_score"),
            F.sum(F.when(is_text, F.col("score")).otherwise(smoothed)).alias("score"),
        )
    )
    return rows.drop("text").join(sums, "row").select(
        F.col("id").alias(id_col), "held_out", "n_tokens", "n_known",
        F.lit(vocabulary.total).cast("long").alias("train_tokens"), "base_score", "score",
    )
