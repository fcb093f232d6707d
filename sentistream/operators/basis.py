"""A two-dimensional map of all records, fitted once, saved as a version and used for every later batch.

The map consists of the right singular vectors of the records' feature matrix for its two largest singular values, uncentred.
The matrix stays sparse and distributed: a step multiplies it with a few vectors inside the tasks and adds up the products
by bucket.  The driver holds vectors only, whose length is the number of feature buckets in use, however many records there are.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sentistream.operators.features import RID
from sentistream.operators.svd import _signed
from sentistream.session import cut_lineage

BLOCK = 4
WIDTH = 24


class NotConverged(RuntimeError):
    """The fit ended before its error bound was met."""


def _multiply(feats: DataFrame, buckets: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """X'X times ``vectors``, with a row for each of ``buckets``."""
    names = [f"z{j}" for j in range(vectors.shape[1])]
    shared = feats.sparkSession.sparkContext.broadcast((buckets, vectors))

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buckets, vectors = shared.value
        total = np.zeros_like(vectors)
        for batch in batches:
            features = batch.column("features")
            terms = features.flatten()
            record = np.repeat(np.arange(len(features)), features.value_lengths().fill_null(0).to_numpy(zero_copy_only=False))
            at, value = np.searchsorted(buckets, terms.field("idx").to_numpy()), terms.field("value").to_numpy()
            for j in range(vectors.shape[1]):
                along = np.bincount(record, value * vectors[at, j], len(features))
                total[:, j] += np.bincount(at, value * along[record], len(buckets))
        used = np.flatnonzero(total.any(axis=1))
        yield pa.RecordBatch.from_arrays([pa.array(used), *(pa.array(total[used, j]) for j in range(len(names)))], ["at", *names])

    schema = "at long, " + ", ".join(f"{name} double" for name in names)
    sums = feats.select("features").mapInArrow(products, schema).groupBy("at").agg(*(F.sum(name).alias(name) for name in names)).toPandas()
    out = np.zeros_like(vectors)
    out[sums["at"].to_numpy()] = sums[names].to_numpy()
    shared.unpersist()
    return out


def fit(feats: DataFrame, tolerance: float = 1e-9, max_steps: int = 200) -> DataFrame:
    """(idx, v1, v2): the map of ``feats``, each vector signed so that its largest entry is positive.

    The vectors' error is at most about ``tolerance``; ``NotConverged`` is raised if ``max_steps`` products don't reach it.
    A vector beyond the matrix's rank is 0.  Without any feature the map is empty.
    """
    spark = feats.sparkSession
    feats = cut_lineage(feats.select("features"))
    found = feats.select(F.explode("features.idx").alias("idx")).distinct().toPandas()["idx"]
    buckets = np.sort(found.to_numpy(dtype=np.int64))
    schema = "idx long, v1 double, v2 double"
    if not len(buckets):
        return spark.createDataFrame([], schema)
    start = np.random.default_rng(0).normal(size=(len(buckets), min(BLOCK, len(buckets))))
    space = np.linalg.qr(start)[0]
    image = _multiply(feats, buckets, space)
    for _ in range(max_steps):
        values, mix = np.linalg.eigh(space.T @ image)
        values, mix = values[::-1], mix[:, ::-1]
        best = space @ mix[:, :BLOCK]
        rest = image @ mix[:, :BLOCK] - best * values[:BLOCK]
        first, second, third = np.append(values, [0.0, 0.0])[:3]
        gaps = np.maximum([first - second, min(first - second, second - third)], 1e-5 * first)[: best.shape[1]]
        if (np.linalg.norm(rest[:, :2], axis=0) <= tolerance * gaps).all():
            break
        if space.shape[1] + BLOCK > WIDTH:
            space, image = space @ mix[:, : 2 * BLOCK], image @ mix[:, : 2 * BLOCK]
        for _ in range(2):
            rest -= space @ (space.T @ rest)
            left, size, _ = np.linalg.svd(rest, full_matrices=False)
            rest = left[:, size > 1e-14 * max(first, 1.0)]
        space, image = np.hstack([space, rest]), np.hstack([image, _multiply(feats, buckets, rest)])
    else:
        raise NotConverged(f"the error bound {tolerance} was not met in {max_steps} steps")
    vectors = np.zeros((len(buckets), 2))
    for j in range(min(2, best.shape[1])):
        if values[j] > 1e-12 * first:
            vectors[:, j] = _signed(best[:, j] / np.linalg.norm(best[:, j]), buckets)
    return spark.createDataFrame(pa.table({"idx": buckets, "v1": vectors[:, 0], "v2": vectors[:, 1]}), schema)


def save(basis: DataFrame, path: str, version: int) -> None:
    """Save a fitted map; a version that exists is never replaced."""
    basis.write.parquet(f"{path}/version={version}")


def load(spark: SparkSession, path: str, version: int) -> DataFrame:
    return spark.read.parquet(f"{path}/version={version}")


def project(feats: DataFrame, basis: DataFrame, keep: list[str]) -> DataFrame:
    """``keep``, pc1 and pc2 of every record; one without features lies at (0, 0).

    The map has a row per feature bucket at most, so it is small enough to go to every task.
    """
    terms = feats.select(RID, *keep, F.explode_outer("features").alias("term")).select(RID, *keep, "term.idx", "term.value")
    points = terms.join(F.broadcast(basis), "idx", "left").groupBy(RID, *keep).agg(
        *(F.coalesce(F.sum(F.col("value") * F.col(v)), F.lit(0.0)).alias(pc) for v, pc in (("v1", "pc1"), ("v2", "pc2"))))
    return points.select(*keep, "pc1", "pc2")
