"""Linear learners: the sequential rule, sharding, and versioned deltas."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from sentistream.operators import linear
from tests.helpers import feats_df, plan_lines

ROWS = [(1, 1, 4, {0: 1.0}), (2, 1, 0, {1: 1.0}), (3, 1, 4, {0: 0.6, 2: 0.8}), (4, 1, 0, {0: 0.6, 1: 0.8})]


def sequential(rows, dim, alpha=1e-4, c=0.003):
    """The per-record update rule, written out plainly, one record at a time."""
    w = {m: np.zeros(dim) for m in linear.MODELS}
    b = {m: 0.0 for m in linear.MODELS}
    t = 0
    for _, _, label, vec in rows:
        x = np.zeros(dim)
        for i, v in vec.items():
            x[i] = v
        y = 1.0 if label == 4 else -1.0
        t += 1
        z = y * (w["sgd"] @ x + b["sgd"])
        eta = 1.0 / (alpha * (999 + t))
        g = 0.0 if z >= 1 else (2 * (1 - z) if z >= -1 else 4.0)
        u = eta * y * g
        w["sgd"] = (1 - eta * alpha) * w["sgd"] + u * x
        b["sgd"] += 0.01 * u
        z = y * (w["perceptron"] @ x + b["perceptron"])
        u = y if z <= 0 else 0.0
        w["perceptron"] = w["perceptron"] + u * x
        b["perceptron"] += 0.01 * u
        z = y * (w["pa"] @ x + b["pa"])
        u = y * max(0.0, 1 - z) / (x @ x + 1 / (2 * c))
        w["pa"] = w["pa"] + u * x
        b["pa"] += 0.01 * u
    return w, b


def _weights(df, dim):
    out = {m: (np.zeros(dim), 0.0) for m in linear.MODELS}
    w = {m: np.zeros(dim) for m in linear.MODELS}
    b = {m: 0.0 for m in linear.MODELS}
    for r in df.collect():
        if r.idx == -1:
            b[r.model] = r.weight
        else:
            w[r.model][r.idx] = r.weight
    del out
    return w, b


def test_one_group_is_the_sequential_rule(spark):
    fold = linear.fold(feats_df(spark, ROWS), ["ord"])
    w, b = _weights(linear.load(None, fold.deltas, fold.meta), 4)
    ew, eb = sequential(ROWS, 4)
    for m in linear.MODELS:
        assert np.allclose(w[m], ew[m], rtol=1e-9, atol=1e-12), m
        assert abs(b[m] - eb[m]) < 1e-12, m
    assert np.allclose(w["perceptron"], [1, -1, 0, 0]) and b["perceptron"] == 0
    assert np.allclose(w["sgd"], [19.940179, -23.928215, 0, 0], atol=1e-6)
    assert abs(b["sgd"] - -0.03976024) < 1e-8
    assert np.allclose(w["pa"], [0.005948, -0.010741, 0.004754, 0], atol=1e-6)


def test_many_batches_and_every_version(spark):
    rng = np.random.default_rng(3)
    rows = []
    for rid in range(1, 61):
        idx = rng.choice(6, size=rng.integers(0, 4), replace=False)
        vals = rng.random(len(idx)) + 0.1
        vec = {int(i): float(v) for i, v in zip(idx, vals / (np.linalg.norm(vals) or 1))}
        rows.append((rid, 1 + (rid - 1) // 7, 4 if rng.random() < 0.5 else 0, vec))
    fold = linear.fold(feats_df(spark, rows), ["ord"])
    for upto in (1, 4, 9):
        w, b = _weights(linear.load(None, fold.deltas, fold.meta, upto=upto), 6)
        ew, eb = sequential([r for r in rows if r[1] <= upto], 6)
        for m in linear.MODELS:
            assert np.allclose(w[m], ew[m], rtol=1e-9, atol=1e-10), (m, upto)
            assert abs(b[m] - eb[m]) < 1e-10


def test_the_place_of_training_changes_nothing(spark):
    rows = [(rid, 1 + rid // 5, 4 if rid % 3 else 0, {rid % 4: 0.6, 4 + rid % 2: 0.8}) for rid in range(40)]
    rows += [(100 + i, 20, 4 * (i % 2), {i % 5: 1.0}) for i in range(12)]  # a batch of two shards
    found = []
    for run_rows in (1000, 11):
        fold = linear.fold(feats_df(spark, rows), ["ord"], linear.LinearSpec(shard_rows=8, run_rows=run_rows))
        found.append(_weights(linear.load(None, fold.deltas, fold.meta), 6))
    for m in linear.MODELS:
        assert np.allclose(found[0][0][m], found[1][0][m], rtol=1e-9, atol=1e-12), m
        assert abs(found[0][1][m] - found[1][1][m]) < 1e-12


def test_no_group_takes_all_batches():
    sizes = [(seq, 4) for seq in range(1, 8)] + [(8, 25), (9, 3)]
    assert linear._plan_segments(sizes, 10, 12) == [([1, 2, 3], 1), ([4, 5, 6], 1), ([7], 1), ([8], 3), ([9], 1)]
    assert linear._plan_segments(sizes[:4], 10, 12, {2}) == [([1, 2], 1), ([3, 4], 1)]


def test_large_batch_is_sharded_and_averaged(spark):
    rows = [(rid, 1, 4 if rid % 2 else 0, {rid % 3: 1.0}) for rid in range(1, 41)]
    spec = linear.LinearSpec(shard_rows=10)
    fold = linear.fold(feats_df(spark, rows), ["ord"], spec)
    shards = fold.meta.where("model = 'sgd'").first()
    assert shards.n_rows == 40
    w, b = _weights(linear.load(None, fold.deltas, fold.meta), 3)
    # parameter mixing: the size-weighted mean of shard models trained from zero
    groups = {}
    for r in feats_df(spark, rows).select("_rid", F.pmod(F.xxhash64("_rid"), F.lit(4)).alias("g")).collect():
        groups.setdefault(r.g, []).append(r._rid)
    expect = {m: np.zeros(3) for m in linear.MODELS}
    expect_b = {m: 0.0 for m in linear.MODELS}
    for ids in groups.values():
        sub = [r for r in rows if r[0] in ids]
        sw, sb = sequential(sub, 3)
        for m in linear.MODELS:
            expect[m] += len(sub) / 40 * sw[m]
            expect_b[m] += len(sub) / 40 * sb[m]
    for m in linear.MODELS:
        assert np.allclose(w[m], expect[m], rtol=1e-9, atol=1e-12), m
        assert abs(b[m] - expect_b[m]) < 1e-12


def test_plans_do_not_grow_with_the_number_of_runs(spark):
    rows = [(rid, 1 + rid // 4, 4 if rid % 3 else 0, {rid % 4: 0.6, 4 + rid % 2: 0.8}) for rid in range(16)]
    sizes, found = [], []
    for run_rows in (8, 4):  # two runs, then four
        fold = linear.fold(feats_df(spark, rows), ["ord"], linear.LinearSpec(run_rows=run_rows))
        sizes.append(plan_lines(linear.load(None, fold.deltas, fold.meta)))
        found.append(_weights(fold.weights, 6))
    assert sizes[0] == sizes[1]
    w, b = _weights(linear.load(None, fold.deltas, fold.meta), 6)
    for m in linear.MODELS:
        for weights, biases in found:
            assert np.allclose(weights[m], w[m], rtol=1e-9, atol=1e-12) and abs(biases[m] - b[m]) < 1e-12


def test_trained_weights_need_no_further_joins(spark):
    rows = [(rid, 1 + rid // 4, 4 if rid % 3 else 0, {rid % 4: 0.6, 4 + rid % 2: 0.8}) for rid in range(16)]
    fold = linear.fold(feats_df(spark, rows), ["ord"], linear.LinearSpec(run_rows=8))
    plan = fold.weights._jdf.queryExecution().executedPlan().toString()
    assert "Join" not in plan and "BroadcastExchange" not in plan
