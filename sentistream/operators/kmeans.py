"""Two-means clustering of feature vectors: seeding, mini-batch updates, drift,
convergence, assignment, and full-batch (Lloyd) clustering of a table.

Centres are tables ``(cluster, idx, value)`` with sizes ``(cluster, n)``.  A
centre has at most one row per bucket, so it is bounded by the feature width
and is broadcast when records are assigned: each record's entries are
exploded, joined to the centres and summed back per record (squared distance
is |x|^2 - 2 x.c + |c|^2).

**Mini-batch updates** (Sculley 2010).  Batch v assigns its records against
the centres as they were before it, then sets c <- (n c + S) / (n + m) and
n <- n + m for the m records and vector sum S assigned to c.  Like the linear
learners, runs of batches are folded inside one ``applyInArrow`` group, exactly;
the group also measures drift and decides when to stop.  The records of a batch
larger than the group cap are assigned and summed by Spark before, and only the
sums reach the group.  The next run starts from the centres that the last one wrote.
Each batch is stored as  c_v = scale_v c_{v-1} + delta_v  with
scale = n / (n + m) and delta = S / (n + m), so any version is one aggregation.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sentistream.operators.features import RID
from sentistream.operators.linear import _plan_segments, batch_sizes, by_batch, in_order, runs_of
from sentistream.session import cut_lineage, scratch_path

K = 2
DRIFT_PERIOD = 1520
TOLERANCES = (0.0005, 0.0009)
SIZE_IDX = -1
FOLD_SCHEMA = "kind string, seq long, cluster int, idx int, value double, earlier double"
"""What a run of batches writes, by ``kind``: a ``delta`` of a batch; the ``size`` it added to a centre of ``earlier`` records;
a ``drift``; the batch that found the centres settled (``stop``); the last ``centre`` entries with those of the last snapshot."""


@dataclass(frozen=True)
class KMeansSpec:
    """Clustering settings: seed, group cap, drift period (1520 batches) and tolerances (0.0005, 0.0009)."""

    seed: int = 7
    rows_per_group: int = 250_000
    period: int = DRIFT_PERIOD
    tolerances: tuple[float, float] = TOLERANCES


def entries(feats: DataFrame, *extra: str) -> DataFrame:
    """One row per record entry; a zero vector keeps one row with null idx."""
    return (feats.select(RID, *extra, F.explode_outer("features").alias("f"))
            .select(RID, *extra, F.col("f.idx").alias("idx"), F.col("f.value").alias("value")))


def _centre_pivot(centres: DataFrame) -> DataFrame:
    return (centres.where(F.col("idx") >= 0).groupBy("idx")
            .agg(*[F.sum(F.when(F.col("cluster") == k, F.col("value"))).alias(f"c{k}") for k in range(K)]))


def _norms(centres: DataFrame) -> dict:
    rows = centres.where(F.col("idx") >= 0).groupBy("cluster").agg(F.sum(F.col("value") ** 2).alias("nsq")).collect()
    out = {k: 0.0 for k in range(K)}
    out.update({r["cluster"]: float(r["nsq"]) for r in rows})
    return out


def assign(feats: DataFrame, centres: DataFrame, keep: list[str]) -> DataFrame:
    """Nearest centre for every record: ``keep`` columns, ``cluster`` and ``dist``.

    Distances equal to 9 decimal places tie and go to the lower cluster.
    """
    norms = _norms(centres)
    joined = entries(feats, *keep).join(F.broadcast(_centre_pivot(centres)), "idx", "left")
    v = F.coalesce(F.col("value"), F.lit(0.0))
    per = joined.groupBy(RID).agg(*[F.first(c).alias(c) for c in keep],
                                  F.sum(v * v).alias("xx"),
                                  *[F.sum(v * F.coalesce(F.col(f"c{k}"), F.lit(0.0))).alias(f"dot{k}") for k in range(K)])
    dists = [F.col("xx") - 2 * F.col(f"dot{k}") + F.lit(norms[k]) for k in range(K)]
    pick1 = F.round(dists[1], 9) < F.round(dists[0], 9)
    return per.select(RID, *keep, F.when(pick1, 1).otherwise(0).alias("cluster"),
                      F.when(pick1, dists[1]).otherwise(dists[0]).alias("dist"))


def _content_key(feats: DataFrame, seed: int) -> F.Column:
    """A per-record pseudo-random key from the record's content, not its position."""
    cols = [c for c in ("line_id", "batch_no", "piece_no", "rec_key", "tweet_id", "posted_at") if c in feats.columns]
    return F.xxhash64(F.lit(seed), F.to_json(F.col("features")), *[F.col(c) for c in cols])


def seed_plus_plus(feats: DataFrame, spec: KMeansSpec = KMeansSpec()) -> DataFrame:
    """Two centres by k-means++: a random record, then one drawn with probability
    proportional to its squared distance from the first (exponential race on a
    hash-derived uniform, so the draw is a top-1, not a sort).

    Raises ``ValueError`` when the records hold fewer than two distinct vectors.
    """
    keyed = feats.withColumn("_key", _content_key(feats, spec.seed))
    first = keyed.orderBy("_key").limit(1).select("features").collect()
    if not first:
        raise ValueError("k-means++ seeding needs at least two distinct vectors; the batch is empty")
    c0 = first[0]["features"]
    spark = feats.sparkSession
    c0_df = spark.createDataFrame([(0, int(e["idx"]), float(e["value"])) for e in c0],
                                  "cluster int, idx int, value double")
    d = assign(keyed, c0_df.unionByName(c0_df.limit(0).withColumn("cluster", F.lit(1))), ["_key", "features"])
    d2 = F.greatest(F.col("dist"), F.lit(0.0))
    u = (F.pmod(F.xxhash64(F.col("_key"), F.lit(spec.seed + 1)), F.lit(1 << 52)).cast("double") + 0.5) / float(1 << 52)
    race = d.where(F.round(d2, 12) > 0).select("features", (-F.log(u) / d2).alias("_race"))
    second = race.orderBy("_race").limit(1).collect()
    if not second:
        raise ValueError("k-means++ seeding needs at least two distinct vectors; all records are equal")
    rows = [(0, int(e["idx"]), float(e["value"])) for e in c0]
    rows += [(1, int(e["idx"]), float(e["value"])) for e in second[0]["features"]]
    return spark.createDataFrame(rows, "cluster int, idx int, value double")


def _batches(rows: pa.Table, order_cols: list[str], centres: _Centres):
    """Each batch's number with, per cluster, the buckets, vector sums and number of the records nearest to it."""
    rows, bounds, idx, values = in_order(rows, order_cols)
    seq, places = rows["seq"].to_numpy(), np.searchsorted(centres.idx, idx)
    for first, end in runs_of(seq):
        s, e = bounds[first], bounds[end]
        x, record = values[s:e], np.repeat(np.arange(end - first), np.diff(bounds[first:end + 1]))
        touched, where = np.unique(places[s:e], return_inverse=True)
        near = centres.nearest(touched, where, x, record, end - first)
        sums = [np.bincount(where, weights=x * (near[record] == k), minlength=len(touched)) for k in range(K)]
        yield int(seq[first]), touched, sums, np.bincount(near, minlength=K).tolist()


def _summed(rows: pa.Table, centres: _Centres):
    """The one batch whose sums were made before."""
    cluster, idx, total = (rows[c].to_numpy() for c in ("cluster", "idx", "value"))
    touched, where = np.unique(np.searchsorted(centres.idx, idx[idx >= 0]), return_inverse=True)
    sums = [np.bincount(where, weights=total[idx >= 0] * (cluster[idx >= 0] == k), minlength=len(touched)) for k in range(K)]
    yield rows["seq"][0].as_py(), touched, sums, [int(total[(idx == SIZE_IDX) & (cluster == k)].sum()) for k in range(K)]


class _Centres:
    """The centres during a run, each as a scalar times a vector over the buckets ``idx``, and their last snapshot."""

    def __init__(self, state: pa.Table, buckets: np.ndarray):
        cluster, idx = state["cluster"].to_numpy(), state["idx"].to_numpy()
        value, earlier = (np.nan_to_num(state[c].to_numpy()) for c in ("value", "earlier"))
        self.idx = np.unique(np.r_[idx[idx >= 0], buckets[buckets >= 0]])
        self.at, self.snapshot, self.n = np.zeros((K, len(self.idx))), np.zeros((K, len(self.idx))), [0.0] * K
        for k in range(K):
            mine = (cluster == k) & (idx >= 0)
            places = np.searchsorted(self.idx, idx[mine])
            self.at[k][places], self.snapshot[k][places] = value[mine], earlier[mine]
            self.n[k] = float(value[(cluster == k) & (idx == SIZE_IDX)].sum())
        self.scale, self.square = [1.0] * K, [float(c @ c) for c in self.at]

    def nearest(self, touched, where, x, record, n: int) -> np.ndarray:
        """The nearer centre of ``n`` records; ``x`` holds their values and ``touched[where]`` the places of these."""
        xx = np.bincount(record, weights=x * x, minlength=n)
        d = [xx - 2.0 * self.scale[k] * np.bincount(record, weights=self.at[k][touched][where] * x, minlength=n) + self.square[k]
             for k in range(K)]
        return (np.round(d[1], 9) < np.round(d[0], 9)).astype("int64")

    def move(self, k: int, touched: np.ndarray, total: np.ndarray, m: int) -> None:
        """Take ``m`` records with the vector sum ``total`` into centre ``k``."""
        a, b = self.n[k] / (self.n[k] + m), 1.0 / (self.n[k] + m)
        at = self.at[k]
        self.square[k] = a * a * self.square[k] + 2.0 * a * b * self.scale[k] * float(at[touched] @ total) + b * b * float(total @ total)
        if a == 0.0:
            at[:] = 0.0
            self.scale[k] = 1.0
        else:
            self.scale[k] *= a
        at[touched] += (b / self.scale[k]) * total
        if self.scale[k] < 1e-6:
            at *= self.scale[k]
            self.scale[k] = 1.0
        self.n[k] += m

    def values(self) -> np.ndarray:
        return self.at * np.array(self.scale)[:, None]


def _fold_group(rows: pa.Table, state: pa.Table, order_cols: list[str], drift: list[float], snapped: bool, spec: KMeansSpec) -> pa.Table:
    """Mini-batch k-means over one group's batches in order, until the centres have settled."""
    summed = "features" not in rows.column_names
    buckets = rows["idx"] if summed else pc.struct_field(pc.list_flatten(rows["features"]), "idx")
    centres, out = _Centres(state, buckets.to_numpy()), []

    def tell(kind, seq, k, idx, value, earlier=0.0):
        idx = np.atleast_1d(idx)
        out.append((kind, seq, k, idx, np.broadcast_to(value, idx.shape), np.broadcast_to(earlier, idx.shape)))

    # the centres move between batches, so each batch is assigned when its turn comes
    for seq, touched, sums, sizes in _summed(rows, centres) if summed else _batches(rows, order_cols, centres):
        if all(drift[k] < spec.tolerances[k] for k in range(K)):
            tell("stop", seq, 0, SIZE_IDX, 0.0)
            break
        for k, m in enumerate(sizes):
            tell("size", seq, k, SIZE_IDX, float(m), centres.n[k])
            if m:
                some = sums[k] != 0.0
                centres.move(k, touched[some], sums[k][some], m)
                tell("delta", seq, k, centres.idx[touched[some]], sums[k][some] / centres.n[k])
        if seq % spec.period == 0:
            now = centres.values()
            if snapped:
                drift = np.sqrt(((now - centres.snapshot) ** 2).sum(axis=1)).tolist()
                for k in range(K):
                    tell("drift", seq, k, SIZE_IDX, drift[k])
            centres.snapshot, snapped = now, True
    now = centres.values()
    for k in range(K):
        some = (now[k] != 0.0) | (centres.snapshot[k] != 0.0)
        tell("centre", 0, k, centres.idx[some], now[k][some], centres.snapshot[k][some])
        tell("centre", 0, k, SIZE_IDX, centres.n[k])
    kinds, seqs, clusters, idx, values, earlier = zip(*out)
    repeats = [len(i) for i in idx]
    names, codes = np.unique(kinds, return_inverse=True)
    return pa.table({
        "kind": pa.array(names.tolist()).take(pa.array(np.repeat(codes, repeats))), "seq": np.repeat(np.array(seqs, "int64"), repeats),
        "cluster": np.repeat(np.array(clusters, "int32"), repeats), "idx": np.concatenate(idx).astype("int32"),
        "value": np.concatenate(values).astype("float64"), "earlier": np.concatenate(earlier).astype("float64")})


def _group_folder(order_cols, drift, snapped, spec):
    def run(rows, state):
        return _fold_group(rows, state, order_cols, drift, snapped, spec)
    return run


@dataclass
class KMeansFold:
    """Per-batch deltas ``(cluster, seq, idx, delta)``, per-batch ``(cluster, seq, m, n, scale)``,
    drift rows ``(seq, cluster, drift)`` and the stop decision."""

    deltas: DataFrame
    meta: DataFrame
    drift: DataFrame
    converged: bool
    stop_seq: int | None
    batches_trained: int


def load(base: DataFrame | None, deltas: DataFrame, meta: DataFrame, upto: int | None = None) -> DataFrame:
    """Centres ``(cluster, idx, value)`` plus sizes (``idx = -1``) after version ``upto``.

    A zero scale (a centre's first assignment) wipes everything before it, so the
    product of later scales is tracked as a log-sum plus a count of zeros.
    """
    if upto is not None:
        deltas = deltas.where(F.col("seq") <= upto)
        meta = meta.where(F.col("seq") <= upto)
    w = Window.partitionBy("cluster").orderBy("seq").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    cum = meta.select("cluster", "seq", "n",
                      F.sum(F.when(F.col("scale") > 0, F.log("scale")).otherwise(0.0)).over(w).alias("cum_log"),
                      F.sum(F.when(F.col("scale") > 0, 0).otherwise(1)).over(w).alias("cum_zero"))
    last = cum.groupBy("cluster").agg(F.max_by("cum_log", "seq").alias("end_log"),
                                      F.max_by("cum_zero", "seq").alias("end_zero"),
                                      F.max_by("n", "seq").alias("n_end"))
    factors = cum.join(last, "cluster").select(
        "cluster", "seq",
        F.when(F.col("end_zero") > F.col("cum_zero"), 0.0)
        .otherwise(F.exp(F.col("end_log") - F.col("cum_log"))).alias("factor"))
    parts = [deltas.join(F.broadcast(factors), ["cluster", "seq"])
             .select("cluster", "idx", (F.col("delta") * F.col("factor")).alias("value"))]
    if base is not None:
        parts.append(base.where(F.col("idx") >= 0).join(F.broadcast(last), "cluster", "left").select(
            "cluster", "idx",
            (F.col("value") * F.when(F.coalesce(F.col("end_zero"), F.lit(0)) > 0, 0.0)
             .otherwise(F.exp(F.coalesce(F.col("end_log"), F.lit(0.0))))).alias("value")))
    vals = parts[0]
    for p in parts[1:]:
        vals = vals.unionByName(p)
    centres = vals.groupBy("cluster", "idx").agg(F.sum("value").alias("value")).where(F.col("value") != 0.0)
    base_n = (base.where(F.col("idx") == SIZE_IDX).select("cluster", F.col("value").alias("n0"))
              if base is not None else None)
    sizes = last.select("cluster", F.col("n_end").alias("n"))
    if base_n is not None:
        sizes = base_n.join(sizes, "cluster", "full_outer").select(
            "cluster", F.coalesce(F.col("n"), F.col("n0")).alias("n"))
    return centres.unionByName(sizes.select("cluster", F.lit(SIZE_IDX).alias("idx"), F.col("n").cast("double").alias("value")))


def _drift(a: DataFrame, b: DataFrame) -> dict:
    """Euclidean distance between two versions of each centre."""
    av = a.where(F.col("idx") >= 0).select("cluster", "idx", F.col("value").alias("va"))
    bv = b.where(F.col("idx") >= 0).select("cluster", "idx", F.col("value").alias("vb"))
    diff = av.join(bv, ["cluster", "idx"], "full_outer").select(
        "cluster", ((F.coalesce("va", F.lit(0.0)) - F.coalesce("vb", F.lit(0.0))) ** 2).alias("d2"))
    out = {k: 0.0 for k in range(K)}
    out.update({r["cluster"]: math.sqrt(r["s"]) for r in diff.groupBy("cluster").agg(F.sum("d2").alias("s")).collect()})
    return out


def fold(feats: DataFrame, order_cols: list[str], seeds: DataFrame, spec: KMeansSpec = KMeansSpec(),
         start: DataFrame | None = None, start_seq: int = 0, snapshot: DataFrame | None = None,
         last_drift: tuple[float, float] = (1.0, 1.0)) -> KMeansFold:
    """Mini-batch two-means over ``feats`` (column ``seq``, 1 for the first non-empty batch).

    Centres are snapshot after every batch whose seq is a multiple of the period;
    from the second snapshot on, the drift of each centre is recorded, and once
    both drifts are under their tolerances the next batch stops training.
    ``start`` (centres and sizes) resumes from a saved state; otherwise the
    ``seeds`` start with size 0.
    """
    spark = feats.sparkSession
    state = start if start is not None else seeds.unionByName(
        spark.createDataFrame([(k, SIZE_IDX, 0.0) for k in range(K)], "cluster int, idx int, value double"))
    state = state.select("cluster", "idx", "value", F.lit(0.0).alias("earlier"))
    if snapshot is not None:
        earlier = snapshot.where(F.col("idx") >= 0).select("cluster", "idx", F.lit(0.0).alias("value"), F.col("value").alias("earlier"))
        state = state.unionByName(earlier).groupBy("cluster", "idx").agg(F.sum("value").alias("value"), F.sum("earlier").alias("earlier"))
    sizes, folder = batch_sizes(feats), scratch_path(spark, "kmeans")
    drift, drift_rows, snapped = list(last_drift), [], snapshot is not None
    stop_seq, trained = None, start_seq
    held = by_batch(feats, order_cols) if sizes else None
    for number, (seqs, n_groups) in enumerate(_plan_segments(sizes, spec.rows_per_group, spec.rows_per_group)):
        rows = held.where(F.col("seq").between(seqs[0], seqs[-1]))
        if n_groups > 1:
            near = assign(rows, state, ["seq", "features"])
            itself = F.array(F.struct(F.lit(SIZE_IDX).alias("idx"), F.lit(1.0).alias("value")))
            rows = (near.select("seq", "cluster", F.explode(F.concat(itself, "features")).alias("f"))
                    .groupBy("seq", "cluster", F.col("f.idx").alias("idx")).agg(F.sum("f.value").alias("value")))
        one = F.lit(0).alias("grp")
        run = _group_folder(order_cols, drift, snapped, spec)
        path = f"{folder}/run={number}"
        rows.groupBy(one).cogroup(state.groupBy(one)).applyInArrow(run, FOLD_SCHEMA).write.parquet(path)
        done = spark.read.schema(FOLD_SCHEMA).parquet(path)
        state = done.where("kind = 'centre'").select("cluster", "idx", "value", "earlier")
        trained = seqs[-1]
        for r in done.where("kind IN ('drift', 'stop')").orderBy("seq", "cluster").collect():
            if r["kind"] == "stop":
                stop_seq, trained = r["seq"], r["seq"] - 1
            else:
                drift[r["cluster"]] = r["value"]
                drift_rows.append((r["seq"], r["cluster"], r["value"]))
        if stop_seq is not None:
            break
        snapped = snapped or seqs[-1] // spec.period > (seqs[0] - 1) // spec.period
    drift_df = spark.createDataFrame(drift_rows, "seq long, cluster int, drift double")
    if not sizes:
        empty_d = spark.createDataFrame([], "cluster int, seq long, idx int, delta double")
        empty_m = spark.createDataFrame([], "cluster int, seq long, m double, n double, scale double")
        return KMeansFold(empty_d, empty_m, drift_df, False, None, trained)
    done = spark.read.schema(FOLD_SCHEMA).parquet(folder)
    n = F.col("earlier") + F.col("value")
    meta = done.where("kind = 'size'").select("cluster", "seq", F.col("value").alias("m"), n.alias("n"),
                                              F.when(F.col("value") > 0, F.col("earlier") / n).otherwise(1.0).alias("scale"))
    deltas = done.where("kind = 'delta'").select("cluster", "seq", "idx", F.col("value").alias("delta"))
    return KMeansFold(deltas, meta, drift_df, stop_seq is not None, stop_seq, trained)


def lloyd(feats: DataFrame, spec: KMeansSpec = KMeansSpec(), max_rounds: int = 100,
          tolerance: float = 0.0005) -> DataFrame:
    """Full-batch k-means seeded by k-means++: assign every row, move each centre to
    the mean of its rows, until no centre moves by ``tolerance`` or more, or after
    ``max_rounds``.  Returns one row per cluster: ``n`` (rows of the last
    assignment), ``sse`` (their squared distances to the centre they moved to)
    and ``rounds``.  An empty cluster keeps its centre."""
    spark = feats.sparkSession
    keep = [c for c in ("line_id", "batch_no", "piece_no", "rec_key", "tweet_id", "posted_at") if c in feats.columns]
    feats = cut_lineage(feats.select(RID, "features", *keep))
    centres = cut_lineage(seed_plus_plus(feats, spec))
    xx = entries(feats).groupBy(RID).agg(F.sum(F.coalesce(F.col("value"), F.lit(0.0)) ** 2).alias("xx"))
    rounds, size = 0, None
    for rounds in range(1, max_rounds + 1):
        assigned = cut_lineage(assign(feats, centres, []).select(RID, "cluster"))
        size = cut_lineage(assigned.join(xx, RID).groupBy("cluster")
                           .agg(F.count(F.lit(1)).alias("n"), F.sum("xx").alias("sxx")))
        sums = (entries(feats).where(F.col("idx").isNotNull()).join(assigned, RID)
                .groupBy("cluster", "idx").agg(F.sum("value").alias("s")))
        moved = sums.join(F.broadcast(size), "cluster").select("cluster", "idx", (F.col("s") / F.col("n")).alias("value"))
        present = {r["cluster"] for r in size.select("cluster").collect()}
        empty = [k for k in range(K) if k not in present]
        if empty:
            moved = moved.unionByName(centres.where(F.col("cluster").isin(empty)))
        moved = cut_lineage(moved)
        shift = _drift(moved, centres)
        centres = moved
        if all(shift[k] < tolerance for k in range(K)):
            break
    norms = _norms(centres)
    zero = spark.createDataFrame([(k, 0, 0.0, norms[k]) for k in range(K)], "cluster int, n long, sxx double, nsq double")
    per = (size.join(F.broadcast(zero.select("cluster", "nsq")), "cluster")
           .unionByName(zero.where(F.col("cluster").isin(empty or [-1]))))
    per = per.groupBy("cluster").agg(F.sum("n").alias("n"), F.sum("sxx").alias("sxx"), F.first("nsq").alias("nsq"))
    sse = F.greatest(F.col("sxx") - F.col("n") * F.col("nsq"), F.lit(0.0))
    return per.select("cluster", F.col("n").cast("bigint").alias("n"), sse.alias("sse"),
                      F.lit(rounds).cast("int").alias("rounds"))
