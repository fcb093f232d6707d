"""The saved map against numpy's singular value decomposition."""

import numpy as np
import pytest

from sentistream.operators import basis
from tests.helpers import feats_df


def _rows(n=300, width=90, seed=5):
    rng = np.random.default_rng(seed)
    weight = 1 / np.arange(1, width + 1)
    rows = []
    for rid in range(n):
        idx = rng.choice(width, size=6, replace=False, p=weight / weight.sum())
        value = rng.random(6)
        rows.append((rid, rid % 3, 0, dict(zip((idx * 11000).tolist(), value / np.linalg.norm(value), strict=True))))
    return [*rows, (n, 0, 0, {})]


def _matrix(rows):
    buckets = sorted({i for *_, v in rows for i in v})
    return np.array([[v.get(b, 0.0) for b in buckets] for *_, v in rows])


def test_points_on_a_saved_map(spark, tmp_path):
    rows = _rows()
    feats = feats_df(spark, rows).repartition(3)
    basis.save(basis.fit(feats), str(tmp_path), 1)
    saved = basis.load(spark, str(tmp_path), 1)
    x = _matrix(rows)
    v = np.linalg.svd(x, full_matrices=False)[2][:2]
    v *= np.sign(v[np.arange(2), np.abs(v).argmax(axis=1)])[:, None]
    points = basis.project(feats.withColumn("id", feats["_rid"]), saved, ["id"]).collect()
    assert len(points) == len(rows)
    for p in points:
        assert np.allclose((p.pc1, p.pc2), v @ x[p.id], rtol=1e-6, atol=1e-9)
    with pytest.raises(Exception, match="exists"):
        basis.save(saved, str(tmp_path), 1)


def test_a_fit_that_misses_its_bound_fails(spark):
    with pytest.raises(basis.NotConverged):
        basis.fit(feats_df(spark, _rows()), max_steps=1)


def test_maps_of_little_data(spark):
    one = feats_df(spark, [(0, 0, 0, {3: 0.6, 5: 0.8}), (1, 0, 0, {3: 0.6, 5: 0.8}), (2, 0, 0, {})])
    found = {r.idx: (round(r.v1, 9), r.v2) for r in basis.fit(one).collect()}
    assert found == {3: (0.6, 0.0), 5: (0.8, 0.0)}
    assert basis.fit(one.where("_rid = 2")).count() == 0
