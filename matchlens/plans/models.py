"""Splits, folds, MLlib classifiers and cross-validated scoring.

Logistic regression is defined on summed losses: it minimises the
summed log loss plus ||w||^2 / (2C) or ||w||_1 / C with an unpenalised
intercept, which is MLlib's mean-loss objective with ``regParam = 1 / (C n)``
over the n rows of the fit. Logistic models of all folds are fitted together (see
``logistic``). Other fold fits run in parallel driver threads; each is an ordinary
distributed MLlib job over the cached matrix.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field
from functools import reduce

from pyspark import SparkContext, StorageLevel
from pyspark.ml.classification import (
    GBTClassificationModel, GBTClassifier, LogisticRegression, RandomForestClassifier)
from pyspark.ml.feature import VectorAssembler, VectorSizeHint
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from matchlens.plans import forests, logistic

DEFAULT_SEED = 42
TEST_SHARE = 0.2
# Resolution of the hash used for the split.
SPLIT_BUCKETS = 10_000
# Hash buckets per label when ranking matches into folds.
FOLD_BUCKETS = 64
# The deepest tree MLlib grows; deeper settings act as unlimited on this data.
MAX_TREE_DEPTH = 30
# Rows per partition of a cached design matrix: iterative fits run one task per
# partition per pass, so tiny partitions only add scheduling overhead.
ROWS_PER_PARTITION = 50_000
# The same for logistic fits of all folds at once. The fits fill the cores by themselves, and every
# partition answers the driver in each of their many passes.
FOLD_ROWS_PER_PARTITION = 1_000_000
# Convergence tolerance for scoring fits, and for fits whose coefficients or probabilities are reported.
# Each further digit costs L1 fits many more passes over the data.
SCORING_TOL = 1e-4
# Memory for node statistics per tree-growing pass; more nodes per pass means fewer passes.
TREE_MEMORY_MB = 1024
# Fold models fitted at the same time (each fit is itself a distributed job).
FOLD_PARALLELISM = 10
# Independent experiments (feature sets, horizons, candidates) scored at the same time.
EXPERIMENT_PARALLELISM = 4
EXACT_TOL = 1e-10


# --- splits and folds -------------------------------------------------------------

def _hash(seed: int, col: str = "match_id") -> F.Column:
    return F.xxhash64(F.lit(int(seed)), F.col(col))


def train_test_split(labelled: DataFrame, seed: int = DEFAULT_SEED,
                     test_share: float = TEST_SHARE) -> DataFrame:
    """'train' or 'test' per match, from a seeded hash of ``match_id`` only."""
    cut = int(round(test_share * SPLIT_BUCKETS))
    bucket = F.pmod(_hash(seed), F.lit(SPLIT_BUCKETS))
    return labelled.select(
        "match_id", F.when(bucket < cut, "test").otherwise("train").alias("part")
    )


def stratified_folds(labelled: DataFrame, k: int = 10, seed: int = DEFAULT_SEED,
                     buckets: int = FOLD_BUCKETS, label: str = "label") -> DataFrame:
    """Fold 0..k-1 per match so that within each label fold sizes differ by at most one.

    Matches are ordered within their label by a seeded hash (ties by id) and
    dealt round-robin. The order is computed without a window over a whole
    label: ranks are taken inside (label, hash bucket) groups, and each group's
    offset comes from a prefix sum over the tiny table of group sizes.
    """
    h = _hash(seed)
    staged = labelled.select("match_id", F.col(label).alias("_label"), h.alias("_h")).withColumn(
        "_bucket", F.pmod(F.col("_h"), F.lit(buckets))
    )
    w = Window.partitionBy("_label", "_bucket").orderBy("_h", "match_id")
    ranked = staged.withColumn("_rn", F.row_number().over(w))
    sizes = staged.groupBy("_label", "_bucket").agg(F.count(F.lit(1)).alias("_n"))
    ow = Window.partitionBy("_label").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_label", "_bucket", F.coalesce(F.sum("_n").over(ow), F.lit(0)).alias("_off"))
    return ranked.join(offsets, ["_label", "_bucket"]).select(
        "match_id", F.pmod(F.col("_off") + F.col("_rn") - 1, F.lit(k)).cast("int").alias("fold")
    )


# --- estimators --------------------------------------------------------------------

@dataclass
class ModelSpec:
    """A classifier family and its parameters, built into an MLlib estimator per fit."""

    family: str
    params: dict = field(default_factory=dict)
    seed: int = DEFAULT_SEED

    def build(self, n_rows: int):
        p = dict(self.params)
        if self.family == "logistic":
            c = float(p.pop("C", 1.0))
            penalty = p.pop("penalty", "l2")
            return LogisticRegression(
                featuresCol="vec", labelCol="label", regParam=1.0 / (c * max(n_rows, 1)),
                elasticNetParam=1.0 if penalty == "l1" else 0.0, standardization=False,
                maxIter=int(p.pop("maxIter", 1000)), tol=float(p.pop("tol", SCORING_TOL)),
                fitIntercept=True, family="binomial",
            )
        if self.family == "forest":
            return RandomForestClassifier(
                featuresCol="vec", labelCol="label", seed=self.seed,
                numTrees=int(p.pop("num_trees", 150)), impurity="entropy",
                featureSubsetStrategy=str(p.pop("feature_share", "sqrt")),
                maxDepth=min(int(p.pop("max_depth", MAX_TREE_DEPTH)), MAX_TREE_DEPTH),
                bootstrap=True, minInstancesPerNode=1, maxBins=32,
                maxMemoryInMB=TREE_MEMORY_MB, cacheNodeIds=True,
            )
        if self.family == "boosting":
            return GBTClassifier(
                featuresCol="vec", labelCol="label", seed=self.seed, lossType="logistic",
                maxIter=int(p.pop("stages", 100)), stepSize=float(p.pop("learning_rate", 0.1)),
                maxDepth=min(int(p.pop("max_depth", 3)), MAX_TREE_DEPTH),
                featureSubsetStrategy=str(p.pop("feature_share", "all")), subsamplingRate=1.0,
                maxMemoryInMB=TREE_MEMORY_MB, cacheNodeIds=True,
            )
        raise ValueError(f"unknown model family {self.family!r}")

    def key(self) -> str:
        return json.dumps({"family": self.family, **self.params}, sort_keys=True)


LOGISTIC_L2 = ModelSpec("logistic", {"penalty": "l2", "C": 1.0})
LOGISTIC_L1 = ModelSpec("logistic", {"penalty": "l1", "C": 10.0})
FOREST_150 = ModelSpec("forest", {"num_trees": 150, "feature_share": "sqrt",
                                  "max_depth": MAX_TREE_DEPTH})
BOOSTING = ModelSpec("boosting", {"stages": 100, "learning_rate": 0.1, "max_depth": 3,
                                  "feature_share": "all"})


def with_vectors(matrix: DataFrame) -> DataFrame:
    """Add the MLlib vector column ``vec`` from ``features`` (JVM-side conversion)."""
    return matrix.withColumn("vec", array_to_vector("features"))


def _compressed(matrix: DataFrame) -> DataFrame:
    """Store ``vec`` without its zeros where that is smaller: most flags of a match are 0."""
    width = len(matrix.select("vec").first()["vec"])
    sized = VectorSizeHint(inputCol="_all", size=width).transform(matrix.withColumnRenamed("vec", "_all"))
    return VectorAssembler(inputCols=["_all"], outputCol="vec").transform(sized).select(*matrix.columns)


def cached(df: DataFrame, rows_per_partition: int = ROWS_PER_PARTITION) -> tuple[DataFrame, int]:
    """Persist a matrix that iterative fits read many times; returns it and its row count.

    It is computed once and then packed into fewer partitions by its row count,
    with its vectors in their smaller form.
    Lost blocks are recomputed from lineage; ``unpersist`` releases the frame.
    """
    computed = df.persist(StorageLevel.MEMORY_AND_DISK)
    n = computed.count()
    packed = _compressed(computed) if n and "vec" in df.columns else computed
    packed = packed.coalesce(max(1, -(-n // rows_per_partition)))
    if "vec" in df.columns and "match_id" in df.columns:
        # Forests draw their samples by row order, so equal input must come in equal order.
        packed = packed.sortWithinPartitions("match_id")
    packed = packed.persist(StorageLevel.MEMORY_AND_DISK)
    packed.count()
    computed.unpersist()
    return packed, n


def fit(spec: ModelSpec, train: DataFrame, n_rows: int | None = None):
    n = n_rows if n_rows is not None else train.count()
    return spec.build(n).fit(train)


def predictions(model, rows: DataFrame) -> DataFrame:
    """(match_id, label, prediction int, probability of a Radiant win)."""
    out = model.transform(rows)
    return out.select(
        "match_id", "label", F.col("prediction").cast("int").alias("prediction"),
        vector_to_array("probability")[1].alias("probability"),
    )


def with_folds(data: DataFrame, folds: DataFrame, rows_per_partition: int = ROWS_PER_PARTITION) -> DataFrame:
    """The feature matrix as vectors with their folds, persisted for the fits of all folds."""
    return cached(with_vectors(data).drop("features").join(folds, "match_id"), rows_per_partition)[0]


def fit_folds(spec: ModelSpec, joined: DataFrame, k: int, use: Callable,
              parallelism: int = FOLD_PARALLELISM) -> list:
    """For each fold, fit on the others and return what ``use(model, rows of the fold, fold)`` makes of it."""
    sizes = {r["fold"]: r["n"] for r in joined.groupBy("fold").agg(F.count(F.lit(1)).alias("n")).collect()}
    total = sum(sizes.values())

    def one(f: int):
        model = fit(spec, joined.where(F.col("fold") != f), total - sizes.get(f, 0))
        return use(model, joined.where(F.col("fold") == f), f)

    return parallel_map(one, range(k), parallelism)


def forest_votes(spec: ModelSpec, joined: DataFrame, k: int, sizes: Sequence[int]) -> DataFrame:
    """Votes of the forests of all folds for their left-out matches (see ``forests.left_out_votes``)."""
    forest = spec.build(0)

    def upper_levels(rows: DataFrame, depth: int) -> list:
        upper = ModelSpec("forest", {**spec.params, "num_trees": sizes[-1], "max_depth": depth}, spec.seed)
        return fit_folds(upper, rows, k, lambda model, *_: model)

    return forests.left_out_votes(joined, k, sizes, forest.getFeatureSubsetStrategy(), forest.getMaxDepth(), spec.seed,
                                  upper_levels)


def predict_folds(spec: ModelSpec, joined: DataFrame, k: int) -> DataFrame:
    """Out-of-fold predictions over a matrix from ``with_folds``."""
    if spec.family == "forest":
        trees = spec.build(0).getNumTrees()
        vote = F.col("votes")[0]
        return forest_votes(spec, joined, k, [trees]).select(
            "match_id", "label", (vote > 0).cast("int").alias("prediction"),
            ((vote / (trees * forests.FULL_VOTE) + 1) / 2).alias("probability"), "fold")
    if spec.family == "logistic":
        found = logistic.fold_coefficients(joined, k, spec.params.get("penalty", "l2"), float(spec.params.get("C", 1.0)))
        return logistic.left_out_predictions(joined, found)
    parts = fit_folds(spec, joined, k, lambda model, rows, f: predictions(model, rows).withColumn("fold", F.lit(f)))
    return reduce(DataFrame.unionByName, parts)


def fold_predictions(spec: ModelSpec, data: DataFrame, folds: DataFrame, k: int) -> DataFrame:
    """Out-of-fold predictions: for each fold, fit on the others and predict it."""
    return predict_folds(spec, with_folds(data, folds), k)


def some_trees(model, start: int, end: int):
    """A model of the trees (or boosting stages) from ``start`` to before ``end`` of a fitted one."""
    context, fitted, boosted = SparkContext._active_spark_context, model._java_obj, isinstance(model, GBTClassificationModel)
    ml = context._jvm.org.apache.spark.ml
    tree_kind = ml.regression.DecisionTreeRegressionModel if boosted else ml.classification.DecisionTreeClassificationModel
    all_trees, trees = fitted.trees(), context._gateway.new_array(tree_kind, end - start)
    for i in range(start, end):
        trees[i - start] = all_trees[i]
    if boosted:
        weights = context._gateway.new_array(context._jvm.double, end - start)
        for i, weight in enumerate(model.treeWeights[start:end]):
            weights[i] = weight
        part = ml.classification.GBTClassificationModel(model.uid, trees, weights, model.numFeatures, 2)
    else:
        part = ml.classification.RandomForestClassificationModel(model.uid, trees, model.numFeatures, 2)
    return type(model)(part).setFeaturesCol("vec")


def accuracy_by_size(model, rows: DataFrame, sizes: Sequence[int]) -> list[float]:
    """Accuracy of the model's first trees for each of the ascending ``sizes``, in one pass over the rows.

    Both kinds of model add up what their trees say, so each tree is asked once.
    """
    margin, right = F.lit(0.0), []
    for start, end in zip([0, *sizes], sizes):
        raw = f"raw_{end}"
        rows = some_trees(model, start, end).setRawPredictionCol(raw).setProbabilityCol("").setPredictionCol("").transform(rows)
        votes = vector_to_array(raw)
        margin = margin + votes[1] - votes[0]
        right.append(F.avg(((margin > 0).cast("double") == F.col("label")).cast("double")))
    return list(rows.agg(*right).first())


def cv_scores_by_size(spec: ModelSpec, joined: DataFrame, k: int, sizes: Sequence[int]) -> list[float]:
    """Mean fold accuracy for each number of trees or stages, from one fit per fold at the size of ``spec``."""
    if spec.family == "forest":
        right = [F.avg(((F.col("votes")[i] > 0).cast("double") == F.col("label")).cast("double")) for i in range(len(sizes))]
        per_fold = forest_votes(spec, joined, k, sizes).groupBy("fold").agg(*right).orderBy("fold").drop("fold").collect()
        return [float(sum(scores) / len(scores)) for scores in zip(*per_fold)]
    per_fold = fit_folds(spec, joined, k, lambda model, rows, _: accuracy_by_size(model, rows, sizes))
    return [float(sum(scores) / len(scores)) for scores in zip(*per_fold)]


def parallel_map(fn: Callable, items: Sequence, workers: int = EXPERIMENT_PARALLELISM) -> list:
    """Apply ``fn`` to each item from driver threads, keeping the input order.

    Each call submits its own Spark jobs; small fits are bound by job latency
    rather than cluster capacity, so running several at once fills idle cores.
    """
    with ThreadPoolExecutor(max_workers=max(1, workers)) as pool:
        return list(pool.map(fn, items))


def fold_accuracy(preds: DataFrame) -> DataFrame:
    """Per fold: test rows, correct predictions and accuracy."""
    return preds.groupBy("fold").agg(
        F.count(F.lit(1)).alias("test_rows"),
        F.sum((F.col("prediction") == F.col("label").cast("int")).cast("long")).alias("correct"),
    ).withColumn("accuracy", F.col("correct") / F.col("test_rows"))


def mean_accuracy(per_fold: DataFrame) -> float:
    """Unweighted mean of the fold accuracies (a k-row aggregate)."""
    return float(per_fold.agg(F.avg("accuracy")).collect()[0][0])


def cv_score(spec: ModelSpec, data: DataFrame, folds: DataFrame, k: int) -> float:
    """Mean fold accuracy of a model; the matrix is released afterwards."""
    joined = with_folds(data, folds, FOLD_ROWS_PER_PARTITION if spec.family == "logistic" else ROWS_PER_PARTITION)
    score = mean_accuracy(fold_accuracy(predict_folds(spec, joined, k)))
    joined.unpersist()
    return score


def accuracy(preds: DataFrame) -> float:
    r = preds.agg(F.avg((F.col("prediction") == F.col("label").cast("int")).cast("double"))).collect()
    return float(r[0][0]) if r and r[0][0] is not None else float("nan")


def coefficients(model, width: int) -> list[tuple[int, float]]:
    """(feature_index, coefficient) rows with index -1 for the intercept."""
    w = model.coefficients.toArray().tolist()
    return [(-1, float(model.intercept))] + [(i, float(w[i])) for i in range(width)]


def logistic_objective(model, data: DataFrame, penalty: str, c: float) -> float:
    """Summed log loss plus the penalty (||w||^2 / (2C) or ||w||_1 / C) of a fitted model."""
    scored = model.transform(with_vectors(data)).select(
        "label", vector_to_array("rawPrediction")[1].alias("m")
    )
    m = F.col("m")
    loss = F.greatest(m, F.lit(0.0)) + F.log1p(F.exp(-F.abs(m))) - F.col("label") * m
    total = float(scored.agg(F.sum(loss)).collect()[0][0])
    w = model.coefficients.toArray()
    pen = float((w ** 2).sum() / (2 * c)) if penalty == "l2" else float(abs(w).sum() / c)
    return total + pen


def grid_candidates(family: str, grid: dict[str, Sequence]) -> list[ModelSpec]:
    """Every combination of a parameter grid as model specs, in grid order."""
    keys = list(grid)
    combos: list[dict] = [{}]
    for k in keys:
        combos = [dict(c, **{k: v}) for c in combos for v in grid[k]]
    return [ModelSpec(family, c) for c in combos]


def effective_key(spec: ModelSpec) -> str:
    """Specs that build the same MLlib model share a key (depths beyond the cap collapse)."""
    p = dict(spec.params)
    if "max_depth" in p:
        p["max_depth"] = min(int(p["max_depth"]), MAX_TREE_DEPTH)
    return json.dumps({"family": spec.family, **p}, sort_keys=True)


def first_spec(specs: Sequence[ModelSpec], score: Callable[[ModelSpec], float]):
    """Best spec by score (first wins ties), with its score."""
    best, best_score = None, float("-inf")
    for s in specs:
        v = score(s)
        if v > best_score:
            best, best_score = s, v
    return best, best_score
