"""Language identification in two steps: the family first, then the language within it.

A text is a vector of hashed byte n-grams (one to four bytes, ASCII letters in
lower case, other ASCII signs and digits taken as blanks). Linear support
vector machines are trained one against one: between families, and between the
closely related languages inside each family.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Families of the languages that are most common on the web; any other language is a family of its own.
FAMILIES = {
    "germanic": "en de nl sv da no nb nn is af fy lb",
    "romance": "fr es it pt ro ca gl oc",
    "slavic": "ru uk be pl cs sk sl hr sr bs bg mk",
    "baltic": "lt lv",
    "uralic": "fi et hu",
    "turkic": "tr az kk uz ky tk",
    "indic": "hi bn mr ne pa gu ur",
    "semitic": "ar he mt am",
}
UNKNOWN = "und"
FEATURES = 1 << 12
#: Labelled texts of one language that training reads at most, about.
SAMPLE_PER_LANGUAGE = 1500
#: Labelled texts of all languages together that training reads at most, about; their vectors take 8 KB each.
MAX_SAMPLE = 30_000
_LETTER = re.compile(r"[^\W\d_]")
_SIGNS = bytes(c if chr(c).isalpha() or c > 127 else 32 for c in range(128)) + bytes(range(128, 256))
_BYTES_AT_ONCE = 1 << 20
_PRIMES = np.array([1, 257, 65_599, 16_777_619], np.uint32)


def _has_letter(text: str) -> bool:
    """Whether a text has a letter; the pattern also finds signs such as ² and ½."""
    return any(sign[0].isalpha() for sign in _LETTER.finditer(text))


def features(text: str) -> np.ndarray:
    """Unit-length vector of the square roots of hashed n-gram counts of a whole text."""
    data = np.frombuffer(b" " + re.sub(rb" {2,}", b" ", text.encode().translate(_SIGNS).lower()) + b" ", np.uint8)
    counts = np.zeros(FEATURES, np.int64)
    for i in range(0, len(data), _BYTES_AT_ONCE):
        part = data[max(0, i - 3) : i + _BYTES_AT_ONCE].astype(np.uint32)
        new = min(i, 3)
        code = np.zeros(len(part), np.uint32)
        for n in range(4):
            if len(part) > n:
                code = code[: len(part) - n] * np.uint32(0x01000193) ^ (part[n:] + _PRIMES[n])
                mixed = (code ^ code >> np.uint32(15)) * np.uint32(0x9E3779B1) >> np.uint32(20)
                counts += np.bincount(mixed[max(0, new - n) :], minlength=FEATURES)
    root = np.sqrt(counts)
    return (root / max(1.0, np.linalg.norm(root))).astype(np.float32)


def _train_svm(x: np.ndarray, y: np.ndarray, epochs: int = 12, penalty: float = 1e-4) -> np.ndarray:
    """Weights (bias last) of a linear SVM for labels -1 and 1, by averaged stochastic sub-gradients."""
    order = np.random.default_rng(7)
    weight, mean, step = np.zeros(x.shape[1] + 1), np.zeros(x.shape[1] + 1), 0
    # Both classes count the same, whatever their sizes.
    cost = np.where(y > 0, 0.5 / max(1, (y > 0).sum()), 0.5 / max(1, (y < 0).sum())) * len(y)
    for epoch in range(epochs):
        for rows in np.array_split(order.permutation(len(y)), max(1, len(y) // 32)):
            step += 1
            wrong = rows[y[rows] * (x[rows] @ weight[:-1] + weight[-1]) < 1]
            pull = cost[wrong] * y[wrong] / len(rows)
            rate = 1 / (penalty * (step + 1000))
            weight[:-1] = weight[:-1] * (1 - rate * penalty) + rate / 100 * (pull @ x[wrong])
            weight[-1] += rate / 1000 * pull.sum()
            if epoch >= epochs // 2:
                mean += weight
    return (mean / max(1, np.linalg.norm(mean[:-1]))).astype(np.float32)


@dataclass
class Separator:
    """One-against-one machines between classes; each pair's machine gives a share of one vote to either."""

    names: list[str]
    weights: np.ndarray
    slopes: np.ndarray

    @classmethod
    def train(cls, x: np.ndarray, labels: np.ndarray) -> Separator:
        names = sorted(set(labels.tolist()))
        weights, slopes = [], []
        for a, b in combinations(names, 2):
            rows = (labels == a) | (labels == b)
            y = np.where(labels[rows] == a, 1.0, -1.0)
            weights.append(w := _train_svm(x[rows], y))
            margins = y * (x[rows] @ w[:-1] + w[-1])
            slopes.append(3 / max(1e-6, float(np.median(margins))))
        return cls(names, np.array(weights, np.float32).reshape(len(weights), x.shape[1] + 1), np.array(slopes))

    def best(self, x: np.ndarray) -> tuple[str, float]:
        """The class with the most votes (the first by name of equals) and its mean share, 0 to 1."""
        if len(self.names) == 1:
            return self.names[0], 1.0
        share = 1 / (1 + np.exp(-np.clip(self.slopes * (self.weights[:, :-1] @ x + self.weights[:, -1]), -30, 30)))
        votes = dict.fromkeys(self.names, 0.0)
        for (a, b), p in zip(combinations(self.names, 2), share.tolist(), strict=True):
            votes[a] += p
            votes[b] += 1 - p
        name = max(self.names, key=votes.__getitem__)
        return name, votes[name] / (len(self.names) - 1)


@dataclass
class LanguageModel:
    """A separator of families, and one of languages for each family."""

    families: Separator
    languages: dict[str, Separator]

    def predict(self, text: str | None) -> tuple[str, float]:
        if not text or not _has_letter(text):
            return UNKNOWN, 0.0
        x = features(text)
        family, sure = self.families.best(x)
        language, within = self.languages[family].best(x)
        return language, sure * within


def train_language_model(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    lang_col: str = "lang",
    per_language: int = SAMPLE_PER_LANGUAGE,
    max_sample: int = MAX_SAMPLE,
) -> LanguageModel | None:
    """Fit the separators on about ``per_language`` labelled texts of each language.

    With many languages each has fewer, so that all together stay near ``max_sample``.
    The sample is drawn by a hash of the id, so it doesn't depend on row order.
    Texts without a letter teach nothing. Returns None if no row is labelled.
    """
    family_of = {lang: family for family, langs in FAMILIES.items() for lang in langs.split()}
    labelled = docs.where(F.col(lang_col).isNotNull() & F.col(text_col).isNotNull())
    sizes = {r[0]: r[1] for r in labelled.groupBy(lang_col).count().collect()}
    if not sizes:
        return None
    per_language = min(per_language, max_sample / len(sizes))
    share = F.create_map(*(F.lit(x) for lang, n in sizes.items() for x in (lang, min(1.0, per_language / n))))
    draw = F.pmod(F.xxhash64(F.coalesce(F.col(id_col).cast("string"), F.col(text_col))), F.lit(1 << 30)) / float(1 << 30)

    @F.arrow_udf("binary")
    def vector(texts: pa.Array) -> pa.Array:
        found = (t.as_py() for t in texts)
        return pa.array([features(t).astype(np.float16).tobytes() if _has_letter(t) else None for t in found], pa.binary())

    rows = (
        labelled.where(draw < share[F.col(lang_col)])
        .select(F.col(lang_col).alias("lang"), F.col(id_col).alias("id"), vector(F.col(text_col)).alias("x"))
        .where("x is not null")
        .toArrow()
        .sort_by([("lang", "ascending"), ("id", "ascending")])
    )
    if not rows.num_rows:
        return None
    x = np.frombuffer(b"".join(rows["x"].to_pylist()), np.float16).reshape(-1, FEATURES).astype(np.float32)
    langs = np.array(rows["lang"].to_pylist())
    families = np.array([family_of.get(lang, lang) for lang in langs.tolist()])
    within = {f: Separator.train(x[families == f], langs[families == f]) for f in sorted(set(families.tolist()))}
    return LanguageModel(Separator.train(x, families), within)


def predict_language(docs: DataFrame, model: LanguageModel | None, text_col: str = "text") -> Column:
    """Struct column (lang, score) for each whole text.

    ``lang`` is a learned language, or ``und`` if the text is null or has no
    letter, or if there is no model. ``score`` lies between 0 and 1.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("struct<lang: string, score: double>")
    def identify(texts: pa.Array) -> pa.Array:
        known = shared.value
        found = [known.predict(t.as_py()) if known else (UNKNOWN, 0.0) for t in texts]
        langs, scores = [f[0] for f in found], [float(f[1]) for f in found]
        return pa.StructArray.from_arrays([pa.array(langs, pa.string()), pa.array(scores, pa.float64())], ["lang", "score"])

    # Else a filter on the result would predict every text a second time.
    return identify.asNondeterministic()(F.col(text_col))
