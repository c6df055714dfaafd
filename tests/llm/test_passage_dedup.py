"""Passage removal against a plain search over all windows; made-up texts and the smallest tables."""

import hashlib
import os
import random
import re

import pyarrow.parquet as pq
import pytest

from matchlens.llm.passage_dedup import passage_report, remove_known_passages

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def plain_removal(rows, window=13):
    """(doc_id, words, removed, kept text) for each row."""
    first = {}
    split = [(doc, WORD.findall(text or "")) for doc, text in rows]
    for doc, words in split:
        for i in range(len(words) - window + 1):
            key = tuple(words[i:i + window])
            if doc is not None:
                first[key] = min(doc, first.get(key, doc))
    out = []
    for doc, words in split:
        gone = set()
        for i in range(len(words) - window + 1):
            if doc is not None and first[tuple(words[i:i + window])] < doc:
                gone.update(range(i, i + window))
        out.append((doc, len(words), len(gone), " ".join(w for i, w in enumerate(words) if i not in gone)))
    return out


def test_passages_between_made_up_texts(spark):
    rng = random.Random(6)
    passages = [[f"p{i}_{j}" for j in range(rng.randint(8, 40))] for i in range(12)]
    rows = []
    for doc in rng.sample(range(1000), 150):
        words = []
        for _ in range(rng.randint(0, 6)):
            words += rng.choice(passages)[rng.randint(0, 5):] + [f"w{rng.randint(0, 3)}" for _ in range(rng.randint(0, 4))]
        rows.append((doc, " ".join(words)))
    same = "one id with two texts " * 4
    rows += [(5000, same + "a"), (5000, same + "b"), (5001, same), (None, same), (5002, None), (5003, ""), (5004, "a\tb\n c")]
    docs = spark.createDataFrame([(*r, 7) for r in rows], "doc_id long, text string, first int")
    found = sorted(map(tuple, remove_known_passages(spark, docs).collect()), key=repr)
    assert found == sorted(plain_removal(rows), key=repr)
    assert remove_known_passages(spark, docs.where("false")).count() == 0


@pytest.mark.parametrize("folder", ["sf0.001", "odd", "sf0.01"])
def test_report_on_whole_tables(spark, folder):
    path = f"{os.environ['TEST_DATA_DIR']}/{folder}"
    if not os.path.exists(path):
        pytest.skip("folder not present")
    rows = [(r["doc_id"], r["text"]) for r in pq.read_table(f"{path}/documents.parquet", columns=["doc_id", "text"]).to_pylist()]
    want = [(*r[:3], hashlib.sha256(r[3].encode()).hexdigest()) for r in plain_removal(rows)]
    assert sorted(map(tuple, passage_report(spark, path).collect()), key=repr) == sorted(want, key=repr)
    assert sum(r[2] for r in want) > 0
