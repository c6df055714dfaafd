"""Model checks: exact optima, planted signals, repeatability."""

import json

import numpy as np
import pytest
from pyspark.ml.classification import RandomForestClassificationModel
from pyspark.ml.linalg import SparseVector
from pyspark.sql import functions as F

from matchlens.plans import experiments, features, models
from matchlens.plans.models import ModelSpec
from matchlens.session import fresh_dir
from matchlens.sources.tables import MatchTables


def _newton_l2(X, y, c):
    A = np.hstack([X, np.ones((len(y), 1))])
    w = np.zeros(A.shape[1])
    R = np.eye(A.shape[1]) / c
    R[-1, -1] = 0.0
    for _ in range(100):
        p = 1 / (1 + np.exp(-A @ w))
        step = np.linalg.solve((A * (p * (1 - p))[:, None]).T @ A + R, A.T @ (p - y) + R @ w)
        w -= step
        if np.abs(step).max() < 1e-12:
            break
    return w


def _objective_l1(X, y, w, b, c):
    m = X @ w + b
    return float(np.sum(np.logaddexp(0, m) - y * m) + np.abs(w).sum() / c)


def _fista_l1(X, y, c, iters=20000):
    A = np.hstack([X, np.ones((len(y), 1))])
    L = np.linalg.norm(A, 2) ** 2 / 4
    w = np.zeros(A.shape[1]); z = w.copy(); t = 1.0
    for _ in range(iters):
        p = 1 / (1 + np.exp(-A @ z))
        g = A.T @ (p - y)
        nxt = z - g / L
        nxt[:-1] = np.sign(nxt[:-1]) * np.maximum(np.abs(nxt[:-1]) - 1 / (c * L), 0)
        t2 = (1 + np.sqrt(1 + 4 * t * t)) / 2
        z = nxt + (t - 1) / t2 * (nxt - w)
        w, t = nxt, t2
    return w


def _planted(spark, n=400, d=6, seed=3):
    rng = np.random.default_rng(seed)
    X = rng.normal(size=(n, d))
    y = (X @ np.linspace(1.5, -1.0, d) + 0.5 * rng.normal(size=n) > 0).astype(float)
    df = spark.createDataFrame(
        [(i, [float(v) for v in X[i]], float(y[i])) for i in range(n)],
        "match_id long, features array<double>, label double",
    )
    return df, X, y


def test_l2_logistic_reaches_the_exact_optimum(spark, data_dir):
    t = MatchTables(spark, data_dir)
    m, n = models.cached(models.with_vectors(features.feature_matrix(t, "peaks")))
    pdf = m.select("features", "label").toPandas()
    X, y = np.array(pdf.features.tolist()), pdf.label.to_numpy()
    exact = _newton_l2(X, y, 1.0)
    model = models.fit(ModelSpec("logistic", {"penalty": "l2", "C": 1.0, "tol": models.EXACT_TOL}), m, n)
    got = np.append(model.coefficients.toArray(), model.intercept)
    small = np.abs(exact) < 1e-2
    assert np.all(np.abs(got - exact)[small] <= 1e-5)
    assert np.all(np.abs(got - exact)[~small] / np.abs(exact[~small]) <= 1e-3)


def test_l1_logistic_objective_is_minimal(spark):
    df, X, y = _planted(spark)
    data, n = models.cached(models.with_vectors(df))
    model = models.fit(ModelSpec("logistic", {"penalty": "l1", "C": 0.05, "tol": models.EXACT_TOL}), data, n)
    got = models.logistic_objective(model, df, "l1", 0.05)
    w = _fista_l1(X, y, 0.05)
    best = _objective_l1(X, y, w[:-1], w[-1], 0.05)
    assert got <= best * (1 + 1e-4)
    assert abs(got - _objective_l1(X, y, model.coefficients.toArray(), model.intercept, 0.05)) < 1e-6


def test_cross_validation_finds_a_planted_signal_and_repeats(spark):
    df, _, y = _planted(spark)
    lab = df.select("match_id", F.col("label").cast("int").alias("label"))
    folds = models.stratified_folds(lab, 5, 11)
    per_fold = models.fold_accuracy(models.fold_predictions(models.LOGISTIC_L2, df, folds, 5))
    rows = per_fold.collect()
    assert sum(r["test_rows"] for r in rows) == len(y)
    assert all(r["accuracy"] == r["correct"] / r["test_rows"] for r in rows)
    majority = max(y.mean(), 1 - y.mean())
    assert models.mean_accuracy(per_fold) > majority + 0.1
    spec = ModelSpec("forest", {"num_trees": 20, "feature_share": "sqrt", "max_depth": 30})
    a = models.fold_predictions(spec, df, folds, 5).select("match_id", "prediction")
    b = models.fold_predictions(spec, df, folds, 5).select("match_id", "prediction")
    assert sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect()))


def test_feature_set_widths(spark, data_dir):
    t = MatchTables(spark, data_dir)
    widths = {"picks": 224, "peaks": 254, "growth": 244, "deaths": 256, "leads": 259}
    for fs, width in widths.items():
        sizes = features.feature_matrix(t, fs).select(F.size("features").alias("w")).distinct().collect()
        assert [r["w"] for r in sizes] == [width] == [features.feature_width(t, fs)]


def test_grid_candidates_and_depth_cap():
    specs = models.grid_candidates("forest", {"max_depth": [40, 60], "feature_share": ["all", "0.9"]})
    assert len(specs) == 4
    assert len({models.effective_key(s) for s in specs}) == 2
    with pytest.raises(ValueError):
        ModelSpec("unknown").build(10)


@pytest.mark.parametrize("spec, sizes", [
    (ModelSpec("forest", {"num_trees": 12, "max_depth": 3}), [1, 5, 12]),
    (ModelSpec("boosting", {"stages": 5, "max_depth": 2}), [2, 5]),
])
def test_parts_of_a_tree_model_score_like_smaller_models(spark, spec, sizes):
    df, _, _ = _planted(spark)
    data, n = models.cached(models.with_vectors(df))
    scores = models.accuracy_by_size(models.fit(spec, data, n), data, sizes)
    assert scores[-1] == models.accuracy(models.predictions(models.fit(spec, data, n), data))
    if spec.family == "boosting":  # the first stages do not depend on how many follow
        fewer = ModelSpec("boosting", {**spec.params, "stages": sizes[0]})
        assert scores[0] == models.accuracy(models.predictions(models.fit(fewer, data, n), data))


def test_grid_search_scores_every_candidate_and_stores_the_winners(spark, data_dir, monkeypatch):
    stored = []
    monkeypatch.setattr(experiments, "fresh_dir", lambda s, *parts: stored.append(fresh_dir(s, *parts)) or stored[-1])
    grids = {"forest": {"num_trees": [2, 4], "max_depth": [40, 60]}, "logistic": {"penalty": ["l2"], "C": [1, 100]},
             "boosting": {"stages": [1, 2], "learning_rate": [0.1], "max_depth": [2]}}
    rows = {r["family"]: r for r in experiments.grid_search(spark, data_dir, grids, k=2).collect()}
    assert {f: r["candidates"] for f, r in rows.items()} == {"forest": 4, "logistic": 2, "boosting": 2}
    for family, row in rows.items():
        best = json.loads(row["best_params"])
        assert 0 <= row["cv_accuracy"] <= 1 and all(best[name] in values for name, values in grids[family].items())
    assert RandomForestClassificationModel.load(f"{stored[0]}/forest").getNumTrees in (2, 4)


def test_forest_sweep_has_a_row_per_count(spark, data_dir):
    rows = experiments.accuracy_by_trees(spark, data_dir, counts=(2, 3, 6), k=2).collect()
    assert [r["num_trees"] for r in rows] == [2, 3, 6] and all(0 <= r["accuracy"] <= 1 for r in rows)


def test_stored_matrices_leave_out_zeros_and_logistic_folds_use_few_partitions(spark, monkeypatch):
    rows = [(i, [0.0] * 60 + [float(i)], float(i % 2)) for i in range(40)]
    df = spark.createDataFrame(rows, "match_id long, features array<double>, label double").repartition(8)
    stored, _ = models.cached(models.with_vectors(df))
    vectors = {r["match_id"]: r["vec"] for r in stored.collect()}
    assert all(isinstance(v, SparseVector) and v.toArray().tolist() == rows[m][1] for m, v in vectors.items())
    # Small limits stand for a large table: two partitions for the logistic fits where others get four.
    monkeypatch.setattr(models, "cached", lambda data, size, real=models.cached: real(data, size // 100_000 + 10))
    folds = models.stratified_folds(df, 2)
    used = []
    monkeypatch.setattr(models, "predict_folds", lambda spec, joined, k, real=models.predict_folds: (
        used.append(joined.rdd.getNumPartitions()) or real(spec, joined, k)))
    models.cv_score(models.LOGISTIC_L2, df, folds, 2)
    models.cv_score(ModelSpec("forest", {"num_trees": 1}), df, folds, 2)
    assert used == [2, 4]
