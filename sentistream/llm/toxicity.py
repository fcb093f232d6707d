"""Toxicity by a chain of linear classifiers.

Categories are predicted one after the other; the probability of each earlier category is an input of the later models.  For
training, those probabilities are predicted out of fold, so a later model sees them as wrong as they will be.

Models are fitted on a bounded sample of labelled documents.  Their inputs are the words and word beginnings that go
with a category most clearly, the length of the text and its share of letters.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SAMPLE = 12_000  # labelled documents that models are fitted on
FEATURES = 250  # words and beginnings per category
FOLDS = 3
STARTS = (5, 6, 7)  # lengths of word beginnings
_WORD = re.compile(r"[^\W\d_]+")


def traits(text: str) -> tuple[set[tuple[int, str]], float, float]:
    """Different words and beginnings (length or 0, string) of a text, its log length in words and its share of letters."""
    words = _WORD.findall(text.lower())
    different = set(words)
    found = {(0, w) for w in different}
    for n in STARTS:
        found.update([(n, w[:n]) for w in different if len(w) > n])
    return found, float(np.log1p(len(words))), sum(map(len, words)) / max(1, len(text))


def _fit(x: np.ndarray, y: np.ndarray, ridge: float = 1.0) -> np.ndarray:
    """Weights of a logistic regression by Newton's method."""
    w = np.zeros(x.shape[1])
    for _ in range(12):
        p = _probability(x, w)
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + ridge * np.eye(len(w)), x.T @ (y - p) - ridge * w)
        w += step
        if abs(step).max() < 1e-4:
            break
    return w


def _probability(x: np.ndarray, w: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))


@dataclass
class Chain:
    """Fitted models: per category its weights and the probability from which it counts as present."""

    categories: list[str]
    columns: dict[tuple[int, str], int]
    weights: list[np.ndarray]
    limits: list[float]

    def inputs(self, texts: list[str | None]) -> np.ndarray:
        x = np.zeros((len(texts), len(self.columns) + 3))
        for i, text in enumerate(texts):
            found, length, letters = traits(text or "")
            x[i, [self.columns[f] for f in found & self.columns.keys()]] = 1
            x[i, -3:] = 1, length, letters
        return x

    def predict(self, texts: list[str | None]) -> np.ndarray:
        """Probabilities, one row per text and one column per category; a text without words has none of them."""
        x = self.inputs(texts)
        worded = x[:, [-2]] > 0
        for w in self.weights:
            x = np.column_stack((x, _probability(x, w)))
        return x[:, x.shape[1] - len(self.weights) :] * worded


def train(docs: DataFrame, labels: DataFrame, categories: list[str], sample: int = SAMPLE, key: str = "doc_id",
          text: str = "text") -> Chain:
    """Fit a chain on at most ``sample`` rows of ``labels`` (``key`` and a 0/1 column per category) and their texts.

    Rows with a null label are left out.  Without labelled texts no category is ever present.
    """
    chosen = labels.select(key, *categories).dropna().orderBy(F.xxhash64(key), key).limit(sample)
    texts = docs.select(key, text).join(F.broadcast(chosen), key).select(text, *[F.col(c).cast("int") for c in categories])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: dict[tuple, Counter] = {}
        for batch in batches:
            classes = zip(*(batch.column(c).to_pylist() for c in categories), strict=True)
            for value, one in zip(batch.column(text).to_pylist(), classes, strict=True):
                seen.setdefault(one, Counter()).update([*traits(value or "")[0], (-1, "")])
        rows = [(n, s, times, list(one)) for one, counts in seen.items() for (n, s), times in counts.items()]
        yield pa.RecordBatch.from_pydict({
            "n": pa.array([r[0] for r in rows], pa.int32()), "s": pa.array([r[1] for r in rows], pa.string()),
            "times": pa.array([r[2] for r in rows], pa.int64()), "classes": pa.array([r[3] for r in rows], pa.list_(pa.int32()))})

    counts = texts.mapInArrow(count, "n int, s string, times long, classes array<int>")
    sums = [F.sum(F.when(F.col("classes")[i] == 1, F.col("times")).otherwise(0)).alias(f"c{i}") for i in range(len(categories))]
    table = counts.groupBy("n", "s").agg(F.sum("times").alias("times"), *sums).where("times > 2").cache()
    total = table.where("n = -1").first()
    columns: dict[tuple[int, str], int] = {}
    if total:
        for i in range(len(categories)):
            expected = F.col("times") * (total[f"c{i}"] / total["times"])
            clear = F.abs(F.col(f"c{i}") - expected) / F.sqrt(expected + 1)
            for r in table.where("n >= 0").orderBy(F.desc(clear), "n", "s").limit(FEATURES).select("n", "s").collect():
                columns.setdefault((r[0], r[1]), len(columns))
    table.unpersist()

    chain = Chain(categories, columns, [], [])

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = chain.inputs(batch.column(text).to_pylist()).astype(np.float32)
            yield pa.RecordBatch.from_arrays([pa.array([r.tobytes() for r in x], pa.binary()),
                                              *(batch.column(c) for c in categories)], ["x", *categories])

    rows = texts.mapInArrow(encode, "x binary, " + ", ".join(f"`{c}` int" for c in categories)).collect() if columns else []
    rows.sort()  # so that the chain doesn't depend on how the documents are partitioned
    x = np.array([np.frombuffer(r[0], np.float32) for r in rows], np.float64).reshape(-1, len(columns) + 3)
    fold = np.array([zlib.crc32(r[0]) % FOLDS for r in rows], np.int64)  # copies share a fold
    for i in range(len(categories)):
        y = np.array([r[i + 1] for r in rows], np.float64)
        apart = np.zeros(len(x))
        for k in range(FOLDS):
            if (fold == k).any() and (fold != k).any():
                apart[fold == k] = _probability(x[fold == k], _fit(x[fold != k], y[fold != k]))
        limits = np.arange(0.1, 0.95, 0.05)
        hits = [2 * ((apart >= t) & (y == 1)).sum() / max(1, (apart >= t).sum() + (y == 1).sum()) for t in limits]
        best = np.flatnonzero(np.array(hits) == max(hits))
        chain.limits.append(float(limits[best[len(best) // 2]]) if y.any() else 2.0)
        chain.weights.append(_fit(x, y))
        x = np.column_stack((x, apart))
    return chain


def classify(docs: DataFrame, chain: Chain, text: str = "text") -> DataFrame:
    """``docs`` with p_<category> and is_<category> for each category of ``chain``; a null text counts as empty."""
    new = [f"{kind}_{c}" for c in chain.categories for kind in ("p", "is")]
    kept = [c for c in docs.columns if c not in new]
    schema = docs.select(*kept, *[(F.lit(0.0) if c.startswith("p_") else F.lit(True)).alias(c) for c in new]).schema

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = chain.predict(batch.column(text).to_pylist())
            columns = [batch.column(c) for c in kept]
            for i, limit in enumerate(chain.limits):
                columns += [pa.array(found[:, i]), pa.array(found[:, i] >= limit)]
            yield pa.RecordBatch.from_arrays(columns, [*kept, *new])

    return docs.mapInArrow(add, schema)
