"""Near-duplicate embeddings by cross-polytope hashing.

A table of the index turns every vector by three rounds of random signs and a fast Hadamard transform; the coordinate of
largest size, with its sign, names the nearest corner of a cross-polytope.  A few such corners make a bucket.  Each vector
goes to its own bucket and to the next likely one (multiprobe).  Vectors that meet in a bucket are compared exactly.

No list of pairs is made.  A bucket gives the number of links of each vector and a spanning forest of the links, so its
output is as long as its input.  Buckets that outgrow a block are compared block against block in different tasks.  Equal
vectors are compared once and weighted by their number.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sentistream.llm.similar import components
from sentistream.session import scratch_path

COSINE = 0.95
TABLES = 6
BLOCK = 1000  # vectors compared with as many others in one task
FILL = 500  # vectors that a bucket should hold


def _rotate(x: np.ndarray, signs: np.ndarray) -> np.ndarray:
    """Rows of ``x`` (a power of two wide) after one round per row of ``signs``."""
    for s in signs:
        x = x * s
        width = 1
        while width < x.shape[1]:
            pairs = x.reshape(len(x), -1, 2, width)
            x = np.concatenate((pairs[:, :, :1] + pairs[:, :, 1:], pairs[:, :, :1] - pairs[:, :, 1:]), 2).reshape(x.shape)
            width *= 2
        x /= math.sqrt(x.shape[1])
    return x


def buckets(vectors: np.ndarray, n_buckets: int, tables: int = TABLES) -> np.ndarray:
    """Two bucket numbers per vector and table, shaped (vectors, tables, 2): the own one and the next likely one."""
    wide = max(2, 1 << (vectors.shape[1] - 1).bit_length())
    padded = np.pad(vectors, ((0, 0), (0, wide - vectors.shape[1])))
    corners = max(1, math.ceil(math.log(max(n_buckets, 2)) / math.log(2 * wide)))
    out = np.zeros((len(vectors), tables, 2), np.int64)
    rows = np.arange(len(vectors))
    for t in range(tables):
        own, following, margin = np.zeros((3, len(vectors), corners))
        for c in range(corners):
            turned = _rotate(padded, np.random.default_rng((t, c, wide)).choice((-1.0, 1.0), (3, wide)))
            best = np.argpartition(-abs(turned), 1, axis=1)[:, :2]
            size = np.take_along_axis(turned, best, 1)
            best = np.where((abs(size[:, 0]) >= abs(size[:, 1]))[:, None], best, best[:, ::-1])
            size = np.take_along_axis(turned, best, 1)
            own[:, c], following[:, c] = (2 * best + (size < 0)).T
            margin[:, c] = abs(size[:, 0]) - abs(size[:, 1])
        other = own.copy()
        least = margin.argmin(1)
        other[rows, least] = following[rows, least]
        for p, codes in enumerate((own, other)):
            number = np.zeros(len(vectors), np.int64)
            for c in range(corners):
                number = number * (2 * wide) + codes[:, c].astype(np.int64)
            out[:, t, p] = number % n_buckets
    return out


def _compare(table: pa.Table, threshold: float) -> pa.Table:
    """Compare the vectors of one side with those of the other (or among themselves): link counts and a spanning forest."""
    ids, copies = table.column("id").to_numpy(), table.column("copies").to_numpy()
    x = np.stack(table.column("vector").to_pylist())
    places = np.stack(table.column("places").to_pylist())
    side = table.column("side").to_numpy()
    here = table.column("place")[0].as_py()
    left, right = np.flatnonzero(side == 0), np.flatnonzero(side == (1 if (side == 1).any() else 0))
    if table.column("first")[0].as_py() != table.column("second")[0].as_py() and not (side == 1).any():
        right = right[:0]
    a, b = np.nonzero(x[left] @ x[right].T >= threshold)
    a, b = left[a], right[b]
    keep = ids[a] < ids[b] if len(right) and side[right[0]] == 0 else ids[a] != ids[b]
    a, b = a[keep], b[keep]
    first = np.ones(len(a), bool)  # a pair counts in the first place where it meets
    for start in range(0, len(a), 1 << 16):
        part = slice(start, start + (1 << 16))
        mine, yours = places[a[part]], places[b[part]]
        for k in range(mine.shape[1]):
            first[part] &= ~((mine[:, k] < here) & (yours == mine[:, k : k + 1]).any(1))
    a, b = a[first], b[first]
    counts = np.bincount(a, copies[b], len(ids)) + np.bincount(b, copies[a], len(ids))

    top = np.arange(len(ids))
    forest = []

    def root(i: int) -> int:
        while top[i] != i:
            top[i] = top[top[i]]
            i = top[i]
        return i

    for i, j in zip(a.tolist(), b.tolist(), strict=True):
        i, j = root(i), root(j)
        if i != j:
            top[i] = j
            forest.append((ids[i], ids[j]))
    some = np.flatnonzero(counts)
    return pa.table({
        "id": pa.array([*ids[some], *(f[0] for f in forest)], pa.int64()),
        "links": pa.array([*counts[some].astype(np.int64), *[None] * len(forest)], pa.int64()),
        "other": pa.array([*[None] * len(some), *(f[1] for f in forest)], pa.int64())})


def link_vectors(vectors: DataFrame, threshold: float = COSINE, key: str = "vec_id", column: str = "embedding") -> DataFrame:
    """Per row: ``key``, n_links (other rows at least ``threshold`` alike by cosine), component_id (the smallest key that
    links lead to) and kept (whether that is the row itself).

    Vectors that are null, empty, zero, or hold null or non-finite components link with nothing, nor do vectors of different
    lengths.  Repeated rows are linked with each other.
    """
    spark = vectors.sparkSession
    values = F.transform(F.col(column), lambda v: v.cast("double"))
    good = F.coalesce(F.forall(values, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
                      & F.exists(values, lambda v: v != 0), F.lit(False))
    rows = vectors.select(F.col(key).alias("vec"), F.when(good, values).alias("vector"))
    classes = (rows.where("vector IS NOT NULL AND vec IS NOT NULL").groupBy("vector")
               .agg(F.min("vec").cast("long").alias("id"), F.count(F.lit(1)).alias("copies")))
    folder = scratch_path(spark, "vectors")
    classes.write.parquet(f"{folder}/classes")
    classes = spark.read.schema(classes.schema).parquet(f"{folder}/classes")
    n_buckets = max(1, classes.count() // FILL)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column("vector").to_pylist()
            for wide in {len(v) for v in lists}:
                at = [i for i, v in enumerate(lists) if len(v) == wide]
                x = np.array([lists[i] for i in at])
                x /= abs(x).max(axis=1, keepdims=True)  # so that squares neither overflow nor vanish
                x /= np.linalg.norm(x, axis=1, keepdims=True)
                found = buckets(x, n_buckets) + n_buckets * np.arange(TABLES)[:, None]
                found = found.reshape(len(x), -1) + n_buckets * TABLES * wide
                own = batch.take(pa.array(at))
                yield pa.RecordBatch.from_pydict({
                    "id": own.column("id"), "copies": own.column("copies"), "vector": pa.array(list(x), pa.list_(pa.float64())),
                    "places": pa.array(list(found), pa.list_(pa.int64()))})

    placed = (classes.select("id", "copies", "vector").mapInArrow(place, "id long, copies long, vector array<double>, places array<long>")
              .withColumn("place", F.explode(F.array_distinct("places"))))
    sizes = placed.groupBy("place").agg(F.ceil(F.count(F.lit(1)) / BLOCK).cast("int").alias("blocks"))
    mine = F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int")
    pairs = F.transform(F.sequence(F.lit(0), F.col("blocks") - 1), lambda b: F.struct(
        F.least(b, F.col("mine")).alias("first"), F.greatest(b, F.col("mine")).alias("second"),
        (F.col("mine") > b).cast("int").alias("side")))
    dealt = (placed.join(sizes, "place").withColumn("mine", mine).withColumn("at", F.explode(pairs))
             .select("id", "copies", "vector", "places", "place", "at.*"))
    found = dealt.groupBy("place", "first", "second").applyInArrow(
        lambda table: _compare(table, threshold), "id long, links long, other long")
    found.write.parquet(f"{folder}/links")
    found = spark.read.schema(found.schema).parquet(f"{folder}/links")

    groups = components(found.where("other IS NOT NULL").select(F.col("id").alias("left_id"), F.col("other").alias("right_id")))
    counts = found.where("links IS NOT NULL").groupBy("id").agg(F.sum("links").alias("links"))
    known = (classes.join(counts, "id", "left").join(groups, "id", "left")
             .select("vector", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                     F.coalesce("component", "id").alias("component_id")))
    component = F.coalesce("component_id", "vec")
    return rows.join(known, "vector", "left").select(
        F.col("vec").alias(key), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        component.alias("component_id"), (F.col("vec") == component).alias("kept"))
