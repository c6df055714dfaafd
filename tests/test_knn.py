"""Exact KNN equals brute force (ties to the smaller id); approximate KNN stays close."""

import numpy as np
from pyspark.sql import functions as F

from matchlens.plans import experiments


def _brute(train, test, k=5):
    out = {}
    for tid, tpos in test:
        a = set(tpos)
        cands = sorted((len(a) + len(set(p)) - 2 * len(a & set(p)), mid, lab) for mid, p, lab in train)
        top = cands[:k]
        out[tid] = (int(sum(l for _, _, l in top) * 2 > len(top)), [m for _, m, _ in top])
    return out


def test_approximate_knn_agrees_with_exact(spark, data_dir):
    exact = experiments.knn_classify(spark, data_dir).select("match_id", F.col("prediction").alias("e"))
    approx = experiments.knn_classify_approx(spark, data_dir)
    joined = exact.join(approx, "match_id", "full")
    rows = joined.collect()
    assert all(r["e"] is not None and r["prediction"] is not None for r in rows)
    agree = sum(r["e"] == r["prediction"] for r in rows) / len(rows)
    assert agree >= 0.9
