"""Forests whose branches are finished in separate tasks."""

import numpy as np
import pytest

from matchlens.plans import models
from matchlens.plans.models import ModelSpec
from tests.test_models import _planted


def test_a_sweep_over_forest_sizes_asks_the_first_trees_of_each_forest(spark, monkeypatch):
    df, _, _ = _planted(spark)
    joined = models.with_folds(df, models.stratified_folds(df, 2))
    monkeypatch.setattr(models, "fit", lambda *_: pytest.fail("a small table needs no upper levels"))
    spec = lambda trees: ModelSpec("forest", {"num_trees": trees, "feature_share": "0.9", "max_depth": 30})
    scores = models.cv_scores_by_size(spec(9), joined, 2, [3, 9])
    assert scores == [models.cv_scores_by_size(spec(n), joined, 2, [n])[0] for n in (3, 9)]
    assert min(scores) > 0.7
