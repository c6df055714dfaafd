"""Text operators against brute force, on small rows with odd cases.

All texts, credentials and labels below are made up for the tests.
"""

import hashlib
import os
import zlib

import numpy as np
import pytest

import corpus_pipeline
from matchlens.llm import (exact_dedup, language_id, mixing, near_dedup, packing, secret_scan, toxicity,
                           url_reputation, vector_dedup)
from pyspark.sql import functions as F

SCHEMA = "doc_id long, text string, lang string, source string, n_chars int, kept string"
ENGLISH = "the quick brown fox jumps over the lazy dog while seven wise owls watch from an old tree near water"
GERMAN = "der schnelle braune fuchs springt über den faulen hund und sieben weise eulen schauen vom alten baum zu"


def rows():
    """Documents with copies, a near copy, nulls, empty and long texts, and a clashing column name."""
    long = " ".join(f"{ENGLISH} {i}" for i in range(3000))
    docs = [(i, f"{ENGLISH} number {i} {ENGLISH[i:]}", "en") for i in range(20)]
    docs += [(100 + i, f"{GERMAN} nummer {i} {GERMAN[i:]}", "de") for i in range(20)]
    near = " ".join(f"w{i}" for i in range(100))
    docs += [(200, near, "en"), (201, near + " more", "en"), (202, near, None), (203, None, None), (204, "", "en"),
             (205, "!!! 123", "en"), (206, long, "en"), (207, None, "de")]
    return [(i, text, lang, None if i % 7 == 0 else f"s{i % 3}", None, "x") for i, text, lang in docs]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(rows(), SCHEMA)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def by_id(df, key="doc_id"):
    return {r[key]: r for r in df.collect()}


def test_exact_duplicates(spark, docs, empty):
    found = by_id(exact_dedup.exact_duplicates(spark, docs.unionByName(docs.where("doc_id = 200"))))
    groups = {}
    for i, text, *_ in rows():
        groups.setdefault(text or "", []).append(i)
    for ids in groups.values():
        for i in ids:
            assert (found[i]["keep_id"], found[i]["group_size"], found[i]["kept"]) == (max(ids), len(ids), i == max(ids))
    assert exact_dedup.exact_duplicates(spark, empty).count() == 0


def test_colliding_digests_are_told_apart(spark, docs):
    index = exact_dedup.DigestIndex(spark, digest=lambda text: F.lpad(F.length(text).cast("string"), 8, "0"))
    found = by_id(exact_dedup.exact_duplicates(
        spark, spark.createDataFrame([(1, "ab"), (2, "cd"), (3, "ab")], "doc_id long, text string"), index))
    assert [found[i]["keep_id"] for i in (1, 2, 3)] == [3, 2, 3]


def test_secrets_need_their_complement(spark):
    texts = [(1, "password=short"), (2, "user=ann password=short"), (3, "user=ann\n\npassword=short"),
             (4, "é token: 'abcdefgh12' secret=x AKIAABCDEFGH1234"), (5, None), (6, "user=ann " + "x " * 200 + "password=short")]
    found = by_id(secret_scan.find_secrets(spark.createDataFrame(texts, "doc_id long, text string")))
    names = {i: [(secret_scan.PARTS[s["kind"]].name, s["start"], s["end"]) for s in r["found"]] for i, r in found.items()}
    assert names[1] == names[3] == names[5] == names[6] == []
    assert names[2] == [("login", 0, 8), ("short", 9, 23)]
    assert names[4] == [("assign", 2, 20), ("short", 22, 30), ("access", 31, 47)]


def test_url_rules_and_reputation(spark):
    pages = [(i, "http://bad.example.net/x", 1) for i in range(60)] + [(100 + i, f"http://h{i % 9}.fine.net/", 0) for i in range(90)]
    pages += [(300, "HTTP://A.Example.ORG/es/1?q", None), (301, None, None), (302, "no scheme", 0), (303, "http://x.com", 0)]
    found = by_id(url_reputation.judge_urls(spark.createDataFrame(pages, "page_id long, url string, bad int")), "page_id")
    assert found[0]["verdict"] == "block" and found[100]["verdict"] == "allow"
    assert (found[300]["host"], found[300]["rule"], found[300]["verdict"]) == ("a.example.org", "example.org/es/", "block")
    assert found[301]["host"] == found[302]["path"] == "" and found[303]["rule"] is None
    assert len(found) == len(pages)


def test_hosts_with_unwanted_names_are_blocked(spark, scratch):
    """By their relatives' reputation even with a single page; a word inside another one does no harm."""
    html = "<p>" + "text " * 400
    hosts = ["m.casino-win.example.net"] * 30 + ["free-bets.other.info"] + ["www.alphabets.example.net"] * 30 + ["downloads.example.net"] * 30
    spark.createDataFrame([(i, f"http://{host}/en/{i}", html) for i, host in enumerate(hosts)],
                          "page_id long, url string, html string").write.parquet(f"{scratch}/pages.parquet")
    found = by_id(url_reputation.url_verdicts(spark, scratch), "page_id")
    assert [found[i]["verdict"] for i in range(len(hosts))] == ["block"] * 31 + ["allow"] * 60


def test_languages(spark, docs, empty):
    model = language_id.learn_languages(docs)
    found = by_id(language_id.predict_languages(spark, docs, model))
    assert all(found[i]["lang_pred"] == "en" and found[100 + i]["lang_pred"] == "de" for i in range(20))
    assert all(found[i]["lang_pred"] == "und" for i in (203, 204, 205, 207))
    assert language_id.predict_languages(spark, empty, language_id.learn_languages(empty)).count() == 0


def test_packing_is_a_round_trip(docs):
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], packing.VOCABULARY)
    whole = packing.Tokenizer.from_file(vocabulary)
    pieces = packing.pack_documents(docs, vocabulary, window=256).toPandas()
    for i, text, *_ in rows():
        ids = np.array([*whole.encode(text or "", add_special_tokens=False).ids, packing.END_OF_TEXT], dtype="<u4")
        at = 0
        for piece in pieces[pieces.doc_id == i].sort_values("start").itertuples():
            assert (piece.start, piece.doc_tokens) == (at, len(ids))
            at += piece.length
            assert piece.ids_crc32 == zlib.crc32(ids[piece.start:at].tobytes())
        assert at == len(ids)
    sizes = pieces.groupby("sequence_id").length.sum()
    assert all(n & (n - 1) == 0 and n <= 256 for n in sizes)
    ordered = pieces.sort_values(["sequence_id", "offset"])
    assert (ordered.groupby("sequence_id").length.cumsum() - ordered.length == ordered.offset).all()


def test_mixture_meets_its_targets(docs, empty):
    targets = {"source": {"s0": 0.3, "s1": 0.3, "s2": 0.3, "(none)": 0.1}, "lang": {"en": 0.5, "de": 0.5}, "topic": {"prose": 1.0}}
    table = mixing.calibrate(docs.where("doc_id < 200"), targets).select("mix.*").toPandas()
    weight = table.tokens * table.probability
    for column, shares in targets.items():
        found = weight.groupby(table[column]).sum() / weight.sum()
        assert all(abs(found[value] - share) < 1e-6 for value, share in shares.items())
    assert mixing.calibrate(empty).count() == 0


def test_a_tiny_source_does_not_lower_the_others(spark):
    texts = [(i, f"{ENGLISH} {i}", "en", f"s{i % 4}") for i in range(2000)]
    kept = {}
    for name, more in (("without", []), ("with", [(9999, "one short text", "en", "new")])):
        table = mixing.calibrate(spark.createDataFrame(texts + more, "doc_id long, text string, lang string, source string"))
        kept[name] = table.select("mix.*").toPandas().groupby("source").probability.mean()
    assert kept["with"]["new"] == 1
    assert all(kept["with"][f"s{i}"] > 0.97 * kept["without"][f"s{i}"] for i in range(4))


def test_every_source_has_its_own_target(spark):
    texts = spark.createDataFrame([(i, ENGLISH, "en", f"s{i % 200}") for i in range(400)],
                                  "doc_id long, text string, lang string, source string")
    assert mixing.calibrate(texts).agg(F.min("mix.probability")).first()[0] > 0.999
    targets = {"source": {f"s{i}": 1 + (i == 199) for i in range(200)}, "lang": {"en": 1}, "topic": {"prose": 1}}
    found = mixing.calibrate(texts.where("source != 's198' or doc_id < 200"), targets).select("mix.*").toPandas()
    assert found.probability.min() > 0


def test_near_duplicates(spark, docs, empty):
    found = by_id(near_dedup.near_duplicates(spark, docs))
    assert {found[i]["component_id"] for i in (200, 201, 202)} == {200}
    assert found[203]["n_shingles"] == found[204]["n_shingles"] == 0 and found[203]["kept"] and found[204]["kept"]
    assert len(found) == len(rows()) and near_dedup.near_duplicates(spark, empty).count() == 0


def test_near_duplicates_equal_brute_force(spark):
    """Edits of one template that are too far from each other, each with a close copy of its own."""
    rng = np.random.default_rng(3)
    template = rng.integers(0, 10_000, 200)
    texts = []
    for i in range(160):
        text, edits = (texts[-1].copy(), 2) if i % 2 else (template.copy(), 5)
        text[rng.integers(0, 200, edits)] = rng.integers(0, 10_000, edits)
        texts.append(text)
    sets = [{tuple(text[i:i + 5]) for i in range(196)} for text in texts]
    least = list(range(len(sets)))
    links = [(a, b) for a in least for b in range(a) if 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    for _ in sets:
        for a, b in links:
            least[a] = least[b] = min(least[a], least[b])
    docs = spark.createDataFrame([(i, " ".join(map(str, text))) for i, text in enumerate(texts)], "doc_id long, text string")
    found = by_id(near_dedup.near_duplicates(spark, docs))
    assert 1 < len(set(least)) < len(sets)
    assert [found[i]["component_id"] for i in range(len(sets))] == least


def test_near_vectors(spark):
    rng = np.random.default_rng(1)
    x = rng.normal(size=(300, 16))
    x[200:260] = x[5] + rng.normal(size=(60, 16)) * 0.12
    x[260:280] = x[7] * 3
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    near = unit @ unit.T >= 0.95
    data = [(i, [float(v) for v in row]) for i, row in enumerate(x)] + [(900, None), (901, [0.0] * 16), (902, [float("nan")] * 16)]
    found = by_id(vector_dedup.near_vectors(spark, spark.createDataFrame(data, "vec_id long, embedding array<double>")), "vec_id")
    assert all(found[i]["n_links"] == near[i].sum() - 1 for i in range(300))
    assert all(found[i]["component_id"] == i and found[i]["n_links"] == 0 for i in (900, 901, 902))


def test_toxicity_held_out(spark):
    texts = [(i, f"{ENGLISH} {'you vile grunkel ' if i % 3 == 0 else ''}{ENGLISH[i % 40:]}") for i in range(300)]
    labels = spark.createDataFrame([(i, int(i % 3 == 0)) for i in range(200)], "doc_id long, toxic int")
    docs = spark.createDataFrame([*texts, (900, None)], "doc_id long, text string")
    found = by_id(toxicity.score_toxicity(docs, toxicity.learn_toxicity(spark, docs, labels)))
    assert np.mean([(found[i]["score"] >= 0.5) == (i % 3 == 0) for i in range(200, 300)]) > 0.95
    assert 0 <= found[900]["score"] <= 1


def test_toxic_words_that_begin_like_harmless_ones(spark):
    texts = [(i, f"{GERMAN} {'übergrunk' if i % 3 == 0 else 'überfluss'} {GERMAN[i % 40:]}") for i in range(300)]
    labels = spark.createDataFrame([(i, int(i % 3 == 0)) for i in range(200)], "doc_id long, toxic int")
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    found = by_id(toxicity.score_toxicity(docs, toxicity.learn_toxicity(spark, docs, labels)))
    assert np.mean([(found[i]["score"] >= 0.5) == (i % 3 == 0) for i in range(200, 300)]) > 0.95


def test_pipeline(spark, docs, empty, scratch):
    docs.write.parquet(f"{scratch}/documents.parquet")
    pieces = corpus_pipeline.run(spark, scratch).toPandas()
    assert len(pieces) and not {200, 201, 203, 204, 205} <= set(pieces.doc_id)
    for name, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, empty, scratch).columns == empty.columns, name
