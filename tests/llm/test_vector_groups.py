"""Groups of near-duplicate vectors against all pairs, on vectors made up for the tests."""

import numpy as np
import pytest

from matchlens.llm import vector_dedup


def made_up_vectors():
    """Far vectors, one dense group, pairs at a cosine just above 0.95, and equal directions."""
    rng = np.random.default_rng(3)
    x = rng.normal(size=(3000, 48))
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    x[500:900] = x[0] + rng.normal(size=(400, 48)) * 0.02
    for i in range(1000, 1400):
        aside = rng.normal(size=48)
        aside -= aside @ x[i - 800] * x[i - 800] if i < 1300 else 0
        x[i] = 0.951 * x[i - 800] + np.sqrt(1 - 0.951**2) * aside / np.linalg.norm(aside)
    x[1500:1540] = x[3] * 2
    return x


def expected(x):
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    near = unit @ unit.T >= 0.95
    group = np.arange(len(x))
    while True:
        least = np.where(near, group, len(x)).min(axis=1)
        if (least == group).all():
            return near.sum(axis=1) - 1, group
        group = least


@pytest.mark.parametrize("sizes", [{}, {"BLOCK": 100, "COARSE": 4}])
def test_all_pairs(spark, monkeypatch, sizes):
    """Also when lists are divided further and spread over several blocks."""
    for name, value in sizes.items():
        monkeypatch.setattr(vector_dedup, name, value)
    x = made_up_vectors()
    data = spark.createDataFrame([(i, row.tolist()) for i, row in enumerate(x)], "vec_id long, embedding array<double>")
    found = vector_dedup.near_vectors(spark, data.repartition(4)).toPandas().set_index("vec_id").sort_index()
    links, group = expected(x)
    assert len(found) == len(x) and (found.n_links <= links).all()
    assert found.n_links.sum() >= 0.99 * links.sum()
    assert (found.component_id == group).mean() >= 0.99
    assert (found.kept == (found.component_id == found.index)).all()


def test_odd_vectors(spark):
    schema = "vec_id long, embedding array<float>, content string, node long"
    rows = [(1, [1.0, 0.0, 0.0]), (2, [2.0, 0.0]), (2, [2.0, 0.0]), (3, None), (4, []), (5, [0.0, 0.0]), (6, [None, 1.0]),
            (7, [float("inf"), 1.0]), (None, [1.0, 0.0]), (8, [0.0, 1.0, 0.0])]
    found = vector_dedup.near_vectors(spark, spark.createDataFrame([(*r, "x", 0) for r in rows], schema)).collect()
    assert sorted((tuple(r) for r in found), key=lambda r: r[0] or 0) == [
        (None, 0, None, True), (1, 1, 1, True), (2, 1, 1, False), *((i, 0, i, True) for i in range(3, 9))]
    assert vector_dedup.near_vectors(spark, spark.createDataFrame([], schema)).count() == 0
