"""Online linear classifiers (SGD with modified Huber loss, perceptron, PA-II).

Labels 0 and 4 become y = -1 and +1; weights start at zero.  With
z = y (w.x + b) each record applies  w <- s w + u x  and  b <- b + 0.01 u:

==========  =====================================================  ==================
model       step u                                                 shrink s
==========  =====================================================  ==================
sgd         eta y g; g = 0 if z >= 1, 2(1 - z) if z >= -1, else 4  1 - eta alpha
perceptron  y if z <= 0, else 0                                    1
pa          y max(0, 1 - z) / (|x|^2 + 1 / (2C))                   1
==========  =====================================================  ==================

with eta = 1 / (alpha (999 + t)) and t counting records from 1 across batches.

**How it is distributed.**  Batches are trained in order.  A batch of n records is
trained in ceil(n / shard_rows) shards, dealt by a hash of the record id; every
shard starts from the weights before the batch, and the results are averaged by
shard size (parameter mixing).  Consecutive batches share an ``applyInArrow`` group,
up to ``run_rows`` records, and the shards of a larger batch are dealt to several
groups; both change where records are trained but not what comes out.  Each model
has groups of its own.  So no group grows with the stream or with a batch.

Records are written once, in the order of their batches, and each run reads only its
own.  What a run has learned is written too, and the next one starts from the weights
read back, so that no plan grows with the number of runs.

**What a batch produces.**  Batch v leaves, per model, a scale factor and a
sparse delta:  w_v = scale_v w_{v-1} + delta_v  (the intercept is the entry
``idx = -1`` and is never scaled).  SGD keeps its weights as a scalar times a
vector, so shrinking costs nothing and deltas stay sparse.  The weights of any
version are then  w_v = sum_u delta_u prod_{u < r <= v} scale_r,  one
aggregation over the deltas, which is also how saved versions are loaded.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sentistream import CLASSES
from sentistream.operators.features import RID
from sentistream.session import cut_lineage, scratch_path, store

MODELS = ("sgd", "perceptron", "pa")
BIAS_IDX = -1
TASKS = 64

DELTA_SCHEMA = "model string, seq long, n_rows long, scale double, idx int, delta double, later double"
"""What a run of batches writes; ``later`` is the product of the scale factors of the run's batches after ``seq``."""


@dataclass(frozen=True)
class LinearSpec:
    """Learner settings: L2 penalty alpha = 1e-4 (SGD), C = 0.003 (PA-II), intercept step 0.01, records per shard and per group."""

    alpha: float = 1e-4
    pa_c: float = 0.003
    intercept_decay: float = 0.01
    shard_rows: int = 5_000
    run_rows: int = 250_000
    renormalize_below: float = 1e-6


@dataclass
class LinearFold:
    """Per-batch deltas ``(model, seq, idx, delta)`` and per-batch ``(model, seq, scale, n_rows)``.

    ``weights`` ``(model, idx, weight)`` is what they lead to.  A batch may have several deltas for a bucket, which add up.
    """

    deltas: DataFrame
    meta: DataFrame
    weights: DataFrame | None = None


def _step(model: str, y: float, z: float, xx: float, t: int, spec: LinearSpec) -> tuple[float, float]:
    """Step u and shrink s for record number ``t`` with margin ``z`` and squared length ``xx``."""
    if model == "sgd":
        eta = 1.0 / (spec.alpha * (999.0 + t))
        g = 0.0 if z >= 1.0 else (2.0 * (1.0 - z) if z >= -1.0 else 4.0)
        return eta * y * g, 1.0 - eta * spec.alpha
    if model == "perceptron":
        return (y if z <= 0.0 else 0.0), 1.0
    return y * max(0.0, 1.0 - z) / (xx + 1.0 / (2.0 * spec.pa_c)), 1.0


def in_order(rows: pa.Table, order_cols: list[str]) -> tuple[pa.Table, np.ndarray, np.ndarray, np.ndarray]:
    """A group's records by batch and ``order_cols``; the bounds of their entries; the entries' buckets and values."""
    keys = [(c, "ascending") for c in ("seq", *order_cols, RID)]
    rows = rows.take(pc.sort_indices(rows, sort_keys=keys, null_placement="at_start"))
    lengths = pc.fill_null(pc.list_value_length(rows["features"]), 0).to_numpy()
    flat = pc.list_flatten(rows["features"])
    idx, value = (pc.struct_field(flat, name).to_numpy() for name in ("idx", "value"))
    return rows, np.r_[0, np.cumsum(lengths)], idx, value


def runs_of(seq: np.ndarray) -> zip:
    """First record and end of each batch in a sorted ``seq``."""
    starts = np.flatnonzero(np.r_[True, seq[1:] != seq[:-1]])
    return zip(starts.tolist(), [*starts[1:].tolist(), len(seq)])


def _train_group(rows: pa.Table, weights: pa.Table, order_cols: list[str], t: int, whole: int | None, spec: LinearSpec) -> pa.Table:
    """Train one model over one group's records, batch by batch, in order.

    ``whole`` is the size of a batch that has other shards elsewhere; of such a batch the group returns its share.
    """
    model = rows["model"][0].as_py()
    rows, bounds, idx, values = in_order(rows, order_cols)
    seq, hashes = rows["seq"].to_numpy(), rows["hash"].to_numpy()
    signs = np.where(rows["label"].to_numpy() == CLASSES[1], 1.0, -1.0).tolist()
    uniq, places = np.unique(idx, return_inverse=True)
    # weights are scale * w, so that shrinking them costs nothing
    w, scale, bias = np.zeros(len(uniq)), 1.0, 0.0
    known, saved = weights["idx"].to_numpy(), weights["weight"].to_numpy()
    if len(known):
        bias = float(saved[known == BIAS_IDX].sum())
        here = np.isin(known, uniq)
        w[np.searchsorted(uniq, known[here])] = saved[here]
    ends = bounds.tolist()
    out = []
    for first, end in runs_of(seq):
        n = whole or end - first
        shard = hashes[first:end] % math.ceil(n / spec.shard_rows)
        touched = np.unique(places[ends[first]:ends[end]])
        start_w, start_scale, start_bias = w[touched], scale, bias
        delta, shrunk, moved, shards = 0.0, 0.0, 0.0, np.unique(shard)
        for k in shards:
            w[touched], scale, bias = start_w, start_scale, start_bias
            records = (first + np.flatnonzero(shard == k)).tolist()
            for number, r in enumerate(records, t + 1):
                s, e = ends[r], ends[r + 1]
                p, x, y = places[s:e], values[s:e], signs[r]
                u, shrink = _step(model, y, y * (scale * float(w[p] @ x) + bias), float(x @ x), number, spec)
                scale *= shrink
                if u != 0.0:
                    w[p] += (u / scale) * x
                    bias += spec.intercept_decay * u
            share = len(records) / n
            delta = delta + share * (scale * (w[touched] - start_w))
            shrunk += share * (scale / start_scale)
            moved += share * (bias - start_bias)
        if len(shards) > 1:
            scale, bias = start_scale * shrunk, start_bias + moved
            w[touched] = start_w + delta / scale
        t += end - first
        keep = delta != 0.0
        out.append((int(seq[first]), end - first, shrunk, np.r_[BIAS_IDX, uniq[touched[keep]]], np.r_[moved, delta[keep]]))
        if scale < spec.renormalize_below:
            w *= scale
            scale = 1.0
    seqs, sizes, scales, buckets, deltas = zip(*out)
    later = np.r_[np.cumprod(scales[:0:-1])[::-1], 1.0]
    repeats = [len(b) for b in buckets]
    return pa.table({
        "model": pa.repeat(model, sum(repeats)), "seq": np.repeat(np.array(seqs, "int64"), repeats),
        "n_rows": np.repeat(np.array(sizes, "int64"), repeats), "scale": np.repeat(np.array(scales, "float64"), repeats),
        "idx": np.concatenate(buckets).astype("int32"), "delta": np.concatenate(deltas), "later": np.repeat(later, repeats)})


def _group_trainer(order_cols, t, whole, spec):
    def run(rows, weights):
        if not rows.num_rows:
            return pa.table({"model": pa.array([], "string"), "seq": pa.array([], "int64"), "n_rows": pa.array([], "int64"),
                             "scale": pa.array([], "float64"), "idx": pa.array([], "int32"), "delta": pa.array([], "float64"),
                             "later": pa.array([], "float64")})
        return _train_group(rows, weights, order_cols, t, whole, spec)
    return run


def empty_weights(spark) -> DataFrame:
    return spark.createDataFrame([], "model string, idx int, weight double")


def _plan_segments(sizes: list[tuple[int, int]], shard_rows: int, run_rows: int,
                   breaks: set[int] | None = None) -> list[tuple[list[int], int]]:
    """Cut ordered (seq, rows) into segments (batches, shards): one batch in
    ``ceil(rows / shard_rows)`` shards, or a run of batches of one shard each
    with at most ``run_rows`` rows.  A run ends after a batch in ``breaks``."""
    segments, run, in_run = [], [], 0
    for seq, rows in sizes:
        shards = math.ceil(rows / shard_rows)
        if run and (shards > 1 or in_run + rows > run_rows):
            segments.append((run, 1))
            run, in_run = [], 0
        if shards > 1:
            segments.append(([seq], shards))
            continue
        run.append(seq)
        in_run += rows
        if breaks and seq in breaks:
            segments.append((run, 1))
            run, in_run = [], 0
    if run:
        segments.append((run, 1))
    return segments


def batch_sizes(feats: DataFrame) -> list[tuple[int, int]]:
    """Records per batch, in batch order (two numbers per batch reach the driver)."""
    sizes = feats.groupBy("seq").agg(F.count(F.lit(1)).alias("n")).toArrow().sort_by("seq")
    return list(zip(sizes["seq"].to_pylist(), sizes["n"].to_pylist()))


def by_batch(feats: DataFrame, order_cols: list[str], *extra: str) -> DataFrame:
    """What training needs of the records, written in batch order, so that a run of batches is read without the others."""
    rows = feats.select(RID, "seq", *extra, *order_cols, "features", F.xxhash64(RID).alias("hash"))
    return store(rows.repartitionByRange("seq", "hash").sortWithinPartitions("seq"), "batches")


def fold(feats: DataFrame, order_cols: list[str], spec: LinearSpec = LinearSpec(),
         start_weights: DataFrame | None = None, start_t: int = 0) -> LinearFold:
    """Train the three linear models over ``feats`` batch by batch (column ``seq``).

    ``feats`` holds ``_rid, seq, label, features`` and ``order_cols`` (the order
    of records within a batch).  ``start_weights`` ``(model, idx, weight)`` and
    ``start_t`` resume from a saved state.
    """
    spark = feats.sparkSession
    weights = start_weights if start_weights is not None else empty_weights(spark)
    sizes = batch_sizes(feats)
    if not sizes:
        return LinearFold(spark.createDataFrame([], "model string, seq long, idx int, delta double"),
                          spark.createDataFrame([], "model string, seq long, n_rows long, scale double"), weights)
    rows_of, t, folder = dict(sizes), int(start_t), scratch_path(spark, "linear")
    held = by_batch(feats, order_cols, "label")
    models = F.explode(F.array(*[F.lit(m) for m in MODELS]))
    for number, (seqs, n_groups) in enumerate(_plan_segments(sizes, spec.run_rows, spec.run_rows)):
        n = sum(rows_of[seq] for seq in seqs)
        shard = F.pmod("hash", F.lit(math.ceil(n / spec.shard_rows)))
        grp = F.pmod(shard, F.lit(n_groups)) if n_groups > 1 else F.lit(0).cast("bigint")
        rows = held.where(F.col("seq").between(seqs[0], seqs[-1])).withColumn("model", models).withColumn("grp", grp)
        state = weights.withColumn("grp", F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(n_groups - 1).cast("bigint"))))
        train = _group_trainer(order_cols, t, n if n_groups > 1 else None, spec)
        # a fixed number of partitions isn't reduced, which would put the models into one task
        (rows.repartition(TASKS, "model", "grp").groupBy("model", "grp")
         .cogroup(state.repartition(TASKS, "model", "grp").groupBy("model", "grp")).applyInArrow(train, DELTA_SCHEMA)
         .write.parquet(f"{folder}/run={number}"))
        weights = cut_lineage(_carried(weights, f"{folder}/run={number}"))
        t += n
    return LinearFold(*_learned(spark, folder), weights)


def _carried(weights: DataFrame, path: str) -> DataFrame:
    """``weights`` after the run written to ``path``: one aggregation, and one number per model that reaches the driver."""
    raw = weights.sparkSession.read.schema(DELTA_SCHEMA).parquet(path)
    shares = raw.where(F.col("idx") == BIAS_IDX).groupBy("model", "seq").agg(F.sum("scale").alias("scale"))
    factor = F.lit(1.0)
    for r in shares.groupBy("model").agg(F.exp(F.sum(F.log("scale"))).alias("factor")).collect():
        factor = F.when(F.col("model") == r["model"], F.lit(r["factor"])).otherwise(factor)

    def scaled(value, by):
        return F.when(F.col("idx") == BIAS_IDX, F.col(value)).otherwise(F.col(value) * by).alias("weight")

    both = weights.select("model", "idx", scaled("weight", factor)).unionByName(raw.select("model", "idx", scaled("delta", F.col("later"))))
    return both.groupBy("model", "idx").agg(F.sum("weight").alias("weight")).where(F.col("weight") != 0.0)


def _learned(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    """Deltas and per-batch factors that runs have written; groups that share a batch each wrote their part of both."""
    raw = spark.read.schema(DELTA_SCHEMA).parquet(path)
    meta = raw.where(F.col("idx") == BIAS_IDX).groupBy("model", "seq").agg(F.sum("n_rows").alias("n_rows"), F.sum("scale").alias("scale"))
    return raw.select("model", "seq", "idx", "delta"), meta


def load(base: DataFrame | None, deltas: DataFrame, meta: DataFrame, upto: int | None = None) -> DataFrame:
    """Weights ``(model, idx, weight)`` after version ``upto`` (default: the last).

    ``base`` is the state before the first delta.  Each delta is multiplied by
    the product of the scale factors of the later versions, taken from a
    running sum of their logarithms over the per-version table (one row per
    batch and model).
    """
    if upto is not None:
        deltas = deltas.where(F.col("seq") <= upto)
        meta = meta.where(F.col("seq") <= upto)
    w = Window.partitionBy("model").orderBy("seq").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    cum = meta.select("model", "seq", F.sum(F.log("scale")).over(w).alias("cum_log"))
    last = cum.groupBy("model").agg(F.max_by("cum_log", "seq").alias("end_log"))
    factors = cum.join(last, "model").select("model", "seq", F.exp(F.col("end_log") - F.col("cum_log")).alias("factor"))
    scaled = (deltas.join(F.broadcast(factors), ["model", "seq"])
              .select("model", "idx", (F.col("delta") * F.when(F.col("idx") == BIAS_IDX, F.lit(1.0))
                                       .otherwise(F.col("factor"))).alias("weight")))
    if base is not None:
        base_scaled = (base.join(F.broadcast(last), "model", "left")
                       .select("model", "idx", (F.col("weight") * F.when(F.col("idx") == BIAS_IDX, F.lit(1.0))
                                                .otherwise(F.exp(F.coalesce(F.col("end_log"), F.lit(0.0)))))
                               .alias("weight")))
        scaled = base_scaled.unionByName(scaled)
    return (scaled.groupBy("model", "idx").agg(F.sum("weight").alias("weight"))
            .where(F.col("weight") != 0.0))
