"""Runs against a plain search over every period; all texts are made up for the tests."""

import random

import pytest

from matchlens.llm.periodic_runs import collapse, collapse_runs, find_runs, run_report


def plain_runs(w):
    found = set()
    for q in range(1, len(w) // 2 + 1):
        i = 0
        while i + q < len(w):
            j = i
            while j + q < len(w) and w[j] == w[j + q]:
                j += 1
            size = j - i + q
            if size >= max(12, 2 * q) and not any(w[i:i + size - p] == w[i + p:i + size] for p in range(1, q)):
                found.add((i, size, q))
            i = max(j, i + 1)
    return sorted(found, key=lambda r: (r[0], r[2]))


@pytest.mark.parametrize("letters", ["ab", "abc", "abcdefgh"])
def test_runs_equal_a_plain_search(letters):
    rng = random.Random(letters)
    for _ in range(1500):
        w = []
        while len(w) < rng.randint(0, 80):
            w += [rng.choice(letters).encode() for _ in range(rng.randint(1, 25))] * rng.randint(1, 4)
            w = w[:len(w) - rng.randint(0, 3)]
        assert find_runs(w) == plain_runs(w), w


def test_long_texts():
    word = [b"x"]
    assert find_runs(word * 50_000) == [(0, 50_000, 1)]
    passage = [b"%d" % i for i in range(5000)]
    assert find_runs(passage * 3 + word) == [(0, 15_000, 5000)]
    assert collapse(passage * 3 + word, [(0, 15_000, 5000)]) == b" ".join(passage + word)


def test_odd_rows(spark):
    rows = [(1, "go " * 12, 5), (1, "go " * 12, 6), (None, "go " * 11, None), (2, None, 1), (3, "", 1), (4, "é ü\tA a", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs int")
    found = [(r["doc_id"], [tuple(x) for x in r["runs"]], r["collapsed"]) for r in collapse_runs(docs).collect()]
    assert found == [(1, [(0, 12, 1)], "go"), (1, [(0, 12, 1)], "go"), (None, [], "go " * 10 + "go"),
                     (2, [], ""), (3, [], ""), (4, [], "é ü A a")]
    report = run_report(docs).collect()
    assert [(r["n_runs"], r["length"], r["exponent_milli"]) for r in report[:3]] == [(1, 12, 12000)] * 2 + [(0, None, None)]
    assert run_report(docs.where("false")).count() == 0
