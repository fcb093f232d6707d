"""Averaged steps of the linear learners against a plain loop, on records made up for the test."""

import random
import tempfile
from collections import defaultdict

from sentistream.operators import averaged, linear
from tests.helpers import feats_df


def _expected(rows, spec):
    weights = {m: defaultdict(float) for m in linear.MODELS}
    seen = 0
    for seq in sorted({r[1] for r in rows}):
        batch = [r for r in rows if r[1] == seq]
        for model, w in weights.items():
            total = defaultdict(float)
            for _, _, label, vec in batch:
                y = 1.0 if label == 4 else -1.0
                z = y * (sum(w[i] * v for i, v in vec.items()) + w[-1])
                u, shrink = linear._step(model, y, round(z, 9) if model == "perceptron" else z, sum(v * v for v in vec.values()), seen + 1, spec)
                for i in w:
                    total[i] += w[i] * (1.0 if i == -1 else shrink)
                for i, v in vec.items():
                    total[i] += u * v
                total[-1] += spec.intercept_decay * u
            weights[model] = defaultdict(float, {i: t / len(batch) for i, t in total.items()})
        seen += len(batch)
    return {(m, i): v for m, w in weights.items() for i, v in w.items() if abs(v) > 1e-12}


def test_averaged_steps(spark):
    rng = random.Random(2)
    rows = [(i, 1 + i // 15, rng.choice([0, 4]), {rng.randrange(9): rng.random() for _ in range(rng.randint(0, 3))}) for i in range(40)]
    spec = linear.LinearSpec()
    for partitions in (1, 5):
        found = averaged.fold(feats_df(spark, rows).repartition(partitions), tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/a", spec)
        weights = {(r.model, r.idx): r.weight for r in linear.load(None, found.deltas, found.meta).collect() if abs(r.weight) > 1e-12}
        expected = _expected(rows, spec)
        assert weights.keys() == expected.keys()
        assert all(abs(weights[k] - v) < 1e-9 for k, v in expected.items())
    empty = averaged.fold(feats_df(spark, rows).limit(0), tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/a", spec)
    assert linear.load(None, empty.deltas, empty.meta).count() == 0
