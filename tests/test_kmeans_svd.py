"""Two-means updates, drift, Lloyd iterations and per-batch SVD projection."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from sentistream.operators import kmeans
from tests.helpers import feats_df, plan_lines

ROWS = [(1, 1, 4, {0: 1.0}), (2, 1, 0, {1: 1.0}), (3, 2, 4, {0: 0.6, 2: 0.8}), (4, 2, 0, {0: 0.6, 1: 0.8})]


def _centres(df, dim=4):
    c = {k: np.zeros(dim) for k in range(2)}
    n = {}
    for r in df.collect():
        if r.idx == -1:
            n[r.cluster] = r.value
        else:
            c[r.cluster][r.idx] = r.value
    return c, n


def _seeds(spark, a, b):
    rows = [(0, i, v) for i, v in a.items()] + [(1, i, v) for i, v in b.items()]
    return spark.createDataFrame(rows, "cluster int, idx int, value double")


def _base(spark, seeds):
    return seeds.unionByName(spark.createDataFrame([(0, -1, 0.0), (1, -1, 0.0)], "cluster int, idx int, value double"))


def test_minibatch_updates_and_drift(spark):
    seeds = _seeds(spark, {0: 1.0}, {1: 1.0})
    spec = kmeans.KMeansSpec(period=1, tolerances=(-1.0, -1.0))
    fold = kmeans.fold(feats_df(spark, ROWS), ["ord"], seeds, spec)
    c, n = _centres(kmeans.load(_base(spark, seeds), fold.deltas, fold.meta))
    assert np.allclose(c[0], [0.8, 0, 0.4, 0]) and np.allclose(c[1], [0.3, 0.9, 0, 0])
    assert n == {0: 2.0, 1: 2.0}
    drift = {r.cluster: round(r.drift, 6) for r in fold.drift.collect()}
    assert drift == {0: 0.447214, 1: 0.316228}


def test_convergence_stops_the_next_batch(spark):
    rows = [(i, 1 + i // 2, 4, {0: 1.0} if i % 2 else {1: 1.0}) for i in range(12)]
    seeds = _seeds(spark, {0: 1.0}, {1: 1.0})
    fold = kmeans.fold(feats_df(spark, rows), ["ord"], seeds, kmeans.KMeansSpec(period=2))
    # identical batches: centres never move, so the drift at seq 4 is 0 and seq 5 stops
    assert fold.converged and fold.stop_seq == 5 and fold.batches_trained == 4


def test_sharded_batch_matches_one_group(spark):
    rng = np.random.default_rng(5)
    rows = [(i, 1, 0, {int(j): float(rng.random()) for j in rng.choice(5, 2, replace=False)}) for i in range(30)]
    seeds = _seeds(spark, {0: 1.0}, {3: 1.0})
    feats = feats_df(spark, rows)
    one = kmeans.fold(feats, ["ord"], seeds, kmeans.KMeansSpec())
    many = kmeans.fold(feats, ["ord"], seeds, kmeans.KMeansSpec(rows_per_group=7))
    a, na = _centres(kmeans.load(_base(spark, seeds), one.deltas, one.meta), 5)
    b, nb = _centres(kmeans.load(_base(spark, seeds), many.deltas, many.meta), 5)
    assert na == nb and all(np.allclose(a[k], b[k], atol=1e-12) for k in range(2))


def test_runs_of_batches_change_nothing_and_keep_plans_small(spark):
    rng = np.random.default_rng(6)
    rows = [(i, 1 + i // 4, 0, {int(j): float(rng.random()) for j in rng.choice(5, 2, replace=False)}) for i in range(24)]
    seeds, found, sizes = _seeds(spark, {0: 1.0}, {3: 1.0}), [], []
    for cap in (12, 8):  # two runs, then three; snapshots fall inside of runs
        fold = kmeans.fold(feats_df(spark, rows), ["ord"], seeds, kmeans.KMeansSpec(rows_per_group=cap, period=2, tolerances=(-1.0, -1.0)))
        sizes.append(plan_lines(kmeans.load(_base(spark, seeds), fold.deltas, fold.meta)))
        found.append([(r.seq, r.cluster, round(r.drift, 9)) for r in fold.drift.orderBy("seq", "cluster").collect()])
    assert sizes[0] == sizes[1]
    assert found[0] == found[1] and [f[:2] for f in found[0]] == [(4, 0), (4, 1), (6, 0), (6, 1)]


def test_seeding_needs_two_vectors(spark):
    with pytest.raises(ValueError):
        kmeans.seed_plus_plus(feats_df(spark, [(1, 1, 0, {0: 1.0}), (2, 1, 4, {0: 1.0})]))
    seeds = kmeans.seed_plus_plus(feats_df(spark, ROWS))
    c, _ = _centres(seeds)
    vectors = [np.array([v.get(i, 0.0) for i in range(4)]) for *_, v in ROWS]
    assert not np.allclose(c[0], c[1])
    for k in range(2):
        assert any(np.allclose(c[k], v) for v in vectors)


def test_lloyd(spark):
    rows = [(i, 1, 0, {0: 1.0}) for i in range(5)] + [(10 + i, 1, 0, {1: 1.0}) for i in range(3)]
    out = {r.cluster: (r.n, round(r.sse, 9), r.rounds) for r in kmeans.lloyd(feats_df(spark, rows)).collect()}
    assert sorted(v[0] for v in out.values()) == [3, 5]
    assert all(v[1] == 0 for v in out.values()) and all(v[2] <= 3 for v in out.values())


def _exact(rows):
    cols = sorted({i for *_, v in rows for i in v})
    X = np.array([[v.get(c, 0.0) for c in cols] for *_, v in rows])
    _, s, vt = np.linalg.svd(X, full_matrices=False)
    out = []
    for j in range(2):
        if j >= len(s) or s[j] < 1e-9:
            out.append(np.zeros(len(rows)))
            continue
        v = vt[j]
        top = np.argmax(np.abs(v))
        v = v if v[top] > 0 else -v
        out.append(X @ v)
    return out
