"""Outcome-prediction experiments as Spark jobs taking ``(spark, data_dir)``.

All experiments share one seeded split of the labelled matches and folds
drawn by ``stratified_folds``, so scores are comparable across feature sets,
models and horizons.
"""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchlens.operators import games, players, timeline
from matchlens.plans import features, knn, models, reports
from matchlens.plans.models import DEFAULT_SEED, LOGISTIC_L1, LOGISTIC_L2, ModelSpec
from matchlens.session import fresh_dir
from matchlens.sources.schemas import timeline_columns
from matchlens.sources.tables import MatchTables

# Feature set and model pairings compared by compare_feature_sets.
PAIRINGS = (
    ("picks", "logistic_l2"), ("picks", "random_forest"), ("picks", "knn"),
    ("peaks", "logistic_l2"), ("peaks", "random_forest"),
    ("peaks", "gradient_boosting"), ("peaks", "logistic_l1"),
    ("growth", "logistic_l2"), ("deaths", "logistic_l2"),
    ("roles_binary", "logistic_l1"), ("roles_weighted", "logistic_l1"),
    ("first_blood", "logistic_l1"), ("stacking", "logistic_l1"), ("leads", "logistic_l1"),
)
# Model used on the held-out part per feature set.
HOLDOUT_MODEL = {
    "picks": LOGISTIC_L2, "peaks": LOGISTIC_L2, "growth": LOGISTIC_L2, "deaths": LOGISTIC_L2,
    "roles_binary": LOGISTIC_L1, "roles_weighted": LOGISTIC_L1, "first_blood": LOGISTIC_L1,
    "stacking": LOGISTIC_L1, "leads": LOGISTIC_L1,
}
SPECS = {"logistic_l2": LOGISTIC_L2, "logistic_l1": LOGISTIC_L1, "random_forest": models.FOREST_150,
         "gradient_boosting": models.BOOSTING}

# Full search grids per model family (tree depths above the engine's cap act as unlimited).
FOREST_GRID = {
    "num_trees": [300], "max_depth": [40, 60, 80, 100, 120, 150, 200, 300, 400, 500, 600],
    "feature_share": ["all", "0.9", "0.8"],
}
BOOSTING_GRID = {
    "stages": [50, 100, 150, 200, 300], "learning_rate": [0.05, 0.1, 0.5, 1.0],
    "max_depth": [4, 6, 8], "feature_share": ["all", "0.9", "0.8"],
}
LOGISTIC_GRID = {"penalty": ["l1", "l2"], "C": [1, 2, 5, 10, 20, 50, 100]}
GRIDS = {"forest": FOREST_GRID, "boosting": BOOSTING_GRID, "logistic": LOGISTIC_GRID}
TREE_COUNTS = tuple(range(100, 501, 50))


def _t(spark: SparkSession, data_dir: str) -> MatchTables:
    return MatchTables(spark, data_dir)


def _split(t: MatchTables, seed: int = DEFAULT_SEED) -> DataFrame:
    return models.train_test_split(reports.labelled_matches(t), seed)


def _part_keys(t: MatchTables, part: str, seed: int = DEFAULT_SEED) -> DataFrame:
    lab = reports.labelled_matches(t)
    return lab.join(_split(t, seed).where(F.col("part") == part), "match_id").select("match_id", "label")


# --- splits and folds ---------------------------------------------------------------

def train_test_split(spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """Seeded 80/20 split of the labelled matches."""
    return _split(_t(spark, data_dir), seed)


def stratified_folds(spark: SparkSession, data_dir: str, k: int = 10,
                     seed: int = DEFAULT_SEED) -> DataFrame:
    """Label-stratified fold per labelled match."""
    return models.stratified_folds(reports.labelled_matches(_t(spark, data_dir)), k, seed)


def feature_matrix(spark: SparkSession, data_dir: str, feature_set: str = "peaks") -> DataFrame:
    """One feature set as (match_id, features, label) per labelled match."""
    return features.feature_matrix(_t(spark, data_dir), feature_set)


# --- scoring ------------------------------------------------------------------------

def cv_accuracy(spark: SparkSession, data_dir: str, feature_set: str = "peaks",
                spec: ModelSpec = LOGISTIC_L2, k: int = 10, seed: int = DEFAULT_SEED) -> DataFrame:
    """Per-fold test rows, correct predictions and accuracy of a model on a feature set."""
    t = _t(spark, data_dir)
    data = features.feature_matrix(t, feature_set)
    folds = models.stratified_folds(reports.labelled_matches(t), k, seed)
    return models.fold_accuracy(models.fold_predictions(spec, data, folds, k))


def _coefficients_frame(spark: SparkSession, rows: list[tuple], extra: dict | None = None) -> DataFrame:
    if extra:
        return spark.createDataFrame(
            [(i, c, *extra.values()) for i, c in rows],
            "feature_index int, coefficient double, " + ", ".join(f"{k} double" for k in extra),
        )
    return spark.createDataFrame(rows, "feature_index int, coefficient double")


def logistic_l2(spark: SparkSession, data_dir: str, feature_set: str = "peaks",
                c: float = 1.0) -> DataFrame:
    """Coefficients of L2 logistic regression (C = 1) fitted on all labelled matches."""
    t = _t(spark, data_dir)
    data, n = models.cached(models.with_vectors(features.feature_matrix(t, feature_set)))
    spec = ModelSpec("logistic", {"penalty": "l2", "C": c, "tol": models.EXACT_TOL})
    model = models.fit(spec, data, n)
    return _coefficients_frame(spark, models.coefficients(model, features.feature_width(t, feature_set)))


def logistic_l1(spark: SparkSession, data_dir: str, feature_set: str = "leads",
                c: float = 10.0) -> DataFrame:
    """Coefficients of L1 logistic regression (C = 10) and the objective value reached."""
    t = _t(spark, data_dir)
    data, n = models.cached(models.with_vectors(features.feature_matrix(t, feature_set)))
    spec = ModelSpec("logistic", {"penalty": "l1", "C": c, "tol": models.EXACT_TOL})
    model = models.fit(spec, data, n)
    objective = models.logistic_objective(model, data, "l1", c)
    rows = models.coefficients(model, features.feature_width(t, feature_set))
    return _coefficients_frame(spark, rows, {"objective": objective})


def _oof(spark: SparkSession, data_dir: str, spec: ModelSpec, feature_set: str = "peaks",
         k: int = 10, seed: int = DEFAULT_SEED) -> DataFrame:
    t = _t(spark, data_dir)
    data = features.feature_matrix(t, feature_set)
    folds = models.stratified_folds(reports.labelled_matches(t), k, seed)
    preds = models.fold_predictions(spec, data, folds, k)
    return preds.select("match_id", "fold", "prediction")


def random_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Out-of-fold predictions of a 150-tree entropy forest on picks plus peaks."""
    return _oof(spark, data_dir, models.FOREST_150)


def gradient_boosting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Out-of-fold predictions of boosted trees on picks plus peaks."""
    return _oof(spark, data_dir, models.BOOSTING)


def _pick_vectors(t: MatchTables) -> DataFrame:
    sel = players.hero_selection(games.match_spine(t.games), t.raw("players"))
    return knn.pick_positions(sel)


def _knn_inputs(t: MatchTables, seed: int = DEFAULT_SEED) -> tuple[DataFrame, DataFrame]:
    pos = _pick_vectors(t)
    train = _part_keys(t, "train", seed).join(pos, "match_id")
    test = _part_keys(t, "test", seed).join(pos, "match_id").select("match_id", "pos")
    return train, test


def knn_classify(spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """Exact five-nearest-neighbour vote on hero picks for every test match."""
    train, test = _knn_inputs(_t(spark, data_dir), seed)
    train, _ = models.cached(train)
    return knn.knn_exact(train, test)


def knn_classify_approx(spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """Approximate five-nearest-neighbour vote on hero picks for every test match."""
    train, test = _knn_inputs(_t(spark, data_dir), seed)
    train, _ = models.cached(train)
    return knn.knn_sorted_approx(train, test)


def _knn_fold_predictions(t: MatchTables, folds: DataFrame, k: int) -> DataFrame:
    pos = _pick_vectors(t)
    lab = reports.labelled_matches(t).join(folds, "match_id").join(pos, "match_id")
    lab, _ = models.cached(lab)
    parts = []
    for f in range(k):
        pred = knn.knn_exact(lab.where(F.col("fold") != f),
                             lab.where(F.col("fold") == f).select("match_id", "pos"))
        parts.append(pred.join(lab.select("match_id", "label"), "match_id")
                     .select("match_id", "label", "prediction", F.lit(f).alias("fold")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def final_model_accuracy(spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED,
                         k: int = 10) -> DataFrame:
    """Cross-validated (train part) and holdout accuracy of L2 logistic on picks plus peaks."""
    t = _t(spark, data_dir)
    all_rows, _ = models.cached(models.with_vectors(features.feature_matrix(t, "peaks")))
    split = _split(t, seed)
    train = all_rows.join(split.where(F.col("part") == "train").select("match_id"), "match_id")
    test = all_rows.join(split.where(F.col("part") == "test").select("match_id"), "match_id")
    train, n_train = models.cached(train)
    n_test = test.count()
    folds = models.stratified_folds(train.select("match_id", "label"), k, seed)
    cv = models.cv_score(LOGISTIC_L2, train.drop("vec"), folds, k)
    model = models.fit(LOGISTIC_L2, train, n_train)
    hold = models.accuracy(models.predictions(model, test))
    return spark.createDataFrame(
        [(n_train, n_test, cv, hold)],
        "train_matches bigint, test_matches bigint, cv_accuracy double, holdout_accuracy double",
    )


def holdout_accuracy(spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """Test-part accuracy of each feature set's model fitted on the train part."""
    t = _t(spark, data_dir)
    split = _split(t, seed)

    def one(fs: str) -> tuple:
        data = models.with_vectors(features.feature_matrix(t, fs)).drop("features").join(split, "match_id")
        data, _ = models.cached(data)
        train = data.where(F.col("part") == "train")
        test = data.where(F.col("part") == "test")
        n_train, n_test = train.count(), test.count()
        model = models.fit(HOLDOUT_MODEL[fs], train, n_train)
        row = (fs, n_train, n_test, models.accuracy(models.predictions(model, test)))
        data.unpersist()
        return row

    rows = models.parallel_map(one, features.FEATURE_SETS)
    return spark.createDataFrame(
        rows, "feature_set string, train_rows bigint, test_rows bigint, accuracy double"
    )


def compare_feature_sets(spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED,
                         k: int = 10) -> DataFrame:
    """Mean fold accuracy of every feature set and model pairing over shared folds."""
    t = _t(spark, data_dir)
    folds, _ = models.cached(models.stratified_folds(reports.labelled_matches(t), k, seed))

    def one(fs: str) -> list[tuple]:
        """All models of a feature set side by side, over one stored matrix."""
        joined = models.with_folds(features.feature_matrix(t, fs), folds)
        width = len(joined.select("vec").first()["vec"])

        def score(model: str) -> tuple:
            preds = (_knn_fold_predictions(t, folds, k) if model == "knn"
                     else models.predict_folds(SPECS[model], joined, k))
            return fs, model, width, models.mean_accuracy(models.fold_accuracy(preds))

        rows = models.parallel_map(score, [m for s, m in PAIRINGS if s == fs])
        joined.unpersist()
        return rows

    rows = [row for found in models.parallel_map(one, features.FEATURE_SETS) for row in found]
    return spark.createDataFrame(
        rows, "feature_set string, model string, n_features int, accuracy double"
    )


def accuracy_by_horizon(spark: SparkSession, data_dir: str,
                        horizons: Sequence[int] = timeline.DEFAULT_HORIZONS,
                        seed: int = DEFAULT_SEED, k: int = 10) -> DataFrame:
    """Mean fold accuracy of L1 logistic on picks plus peaks cut at each horizon.

    Peaks for every horizon come from one pass over the timeline; the folds are
    shared by all horizons.
    """
    t = _t(spark, data_dir)
    lab = reports.labelled_matches(t)
    folds = models.stratified_folds(lab, k, seed)
    folds, _ = models.cached(folds)
    blocks = features.Blocks(t)
    picks = blocks.picks()
    peaks = timeline.wide_peaks_by_horizon(t.raw("player_time"), horizons)
    peaks = peaks.select("match_id", "horizon", features._doubles(*timeline_columns()).alias("pv"))
    peaks, _ = models.cached(peaks)
    zeros = F.array_repeat(F.lit(0.0), len(timeline_columns()))

    def one(h: int) -> tuple:
        ph = peaks.where(F.col("horizon") == h).select("match_id", "pv")
        data = lab.join(picks, "match_id", "left").join(ph, "match_id", "left").select(
            "match_id",
            F.concat(F.coalesce("v", F.array_repeat(F.lit(0.0), 224)), F.coalesce("pv", zeros))
            .alias("features"),
            F.col("label").cast("double").alias("label"),
        )
        return (h, models.cv_score(LOGISTIC_L1, data, folds, k))

    rows = models.parallel_map(one, sorted(set(int(x) for x in horizons)))
    return spark.createDataFrame(rows, "horizon int, accuracy double")


def _train_peaks(t: MatchTables, seed: int) -> DataFrame:
    keys = _part_keys(t, "train", seed)
    return features.feature_matrix(t, "peaks", keys=keys)


def accuracy_by_trees(spark: SparkSession, data_dir: str, counts: Sequence[int] = TREE_COUNTS,
                      seed: int = DEFAULT_SEED, k: int = 8) -> DataFrame:
    """Mean 8-fold accuracy of entropy forests (0.9 of features per split) by tree count.

    Trees of a forest grow independently, so one forest of the largest count per
    fold holds all smaller ones as its first trees.
    """
    data = _train_peaks(_t(spark, data_dir), seed)
    joined = models.with_folds(data, models.stratified_folds(data.select("match_id", "label"), k, seed))
    spec = ModelSpec("forest", {"num_trees": max(counts), "feature_share": "0.9",
                                "max_depth": models.MAX_TREE_DEPTH})
    scores = models.cv_scores_by_size(spec, joined, k, list(counts))
    joined.unpersist()
    return spark.createDataFrame(list(zip(counts, scores)), "num_trees int, accuracy double")


def _grid_scores(specs: Sequence[ModelSpec], joined: DataFrame, k: int) -> dict[str, float]:
    """Mean fold accuracy by ``effective_key``.

    Candidates that differ only in their number of trees or stages come from the
    fits of the largest one; those that build the same model share its score.
    """
    groups: dict[str, dict[int, ModelSpec]] = {}
    for spec in specs:
        size = next((name for name in ("stages", "num_trees") if name in spec.params), None)
        rest = {name: value for name, value in spec.params.items() if name != size}
        groups.setdefault(models.effective_key(ModelSpec(spec.family, rest)), {})[spec.params.get(size, 0)] = spec

    def score(group: dict[int, ModelSpec]) -> dict[str, float]:
        sizes = sorted(group)
        largest = group[sizes[-1]]
        scores = (models.cv_scores_by_size(largest, joined, k, sizes) if sizes[-1] else
                  [models.mean_accuracy(models.fold_accuracy(models.predict_folds(largest, joined, k)))])
        return {models.effective_key(group[size]): value for size, value in zip(sizes, scores)}

    return {key: value for found in models.parallel_map(score, list(groups.values())) for key, value in found.items()}


def grid_search(spark: SparkSession, data_dir: str, grids: dict | None = None,
                seed: int = DEFAULT_SEED, k: int = 8) -> DataFrame:
    """Best candidate per family by 8-fold accuracy on the train part, refitted on all of it.

    The refitted models are stored below the shared work folder, in
    ``tuned_models`` and a folder named after their family.
    """
    data, n = models.cached(models.with_vectors(_train_peaks(_t(spark, data_dir), seed)))
    folds = models.stratified_folds(data.select("match_id", "label"), k, seed)
    joined = models.with_folds(data.drop("vec"), folds)
    path = fresh_dir(spark, "tuned_models")
    rows = []
    for family, grid in (grids or GRIDS).items():
        specs = models.grid_candidates(family, grid)
        scored = _grid_scores(specs, joined, k)
        best, best_score = models.first_spec(specs, lambda s: scored[models.effective_key(s)])
        models.fit(best, data, n).write().save(f"{path}/{family}")
        rows.append((family, json.dumps(best.params, sort_keys=True), best_score, len(specs)))
    joined.unpersist()
    data.unpersist()
    return spark.createDataFrame(
        rows, "family string, best_params string, cv_accuracy double, candidates int"
    )


def score_new_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the final model on all labelled matches and score every match; stored as a table."""
    t = _t(spark, data_dir)
    train, n = models.cached(models.with_vectors(features.feature_matrix(t, "peaks")))
    model = models.fit(ModelSpec("logistic", {**LOGISTIC_L2.params, "tol": models.EXACT_TOL}), train, n)
    spine = games.match_spine(t.games).withColumn("label", F.lit(None).cast("int"))
    everything = models.with_vectors(features.feature_matrix(t, "peaks", keys=spine))
    scored = models.predictions(model, everything).select(
        "match_id", "probability", (F.col("probability") >= 0.5).cast("int").alias("prediction")
    )
    path = fresh_dir(spark, "scored_matches")
    scored.write.parquet(path)
    return spark.read.parquet(path)
