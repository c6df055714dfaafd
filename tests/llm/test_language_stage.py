"""The language filter of the corpus pipeline."""

from matchlens.llm.language_id import drop_unreadable


def test_documents_stay_when_no_language_is_labelled(spark):
    docs = spark.createDataFrame([(1, "some words", None), (2, None, None)], "doc_id long, text string, lang string")
    assert sorted(r["doc_id"] for r in drop_unreadable(spark, docs).collect()) == [1, 2]
