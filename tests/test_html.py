"""Role paragraphs with entities and look-alike attributes (made-up pages)."""

from matchlens.functions import html


def test_entities_and_id(spark):
    pages = ["<p id=heroBioRoles>A &#8211; B - Caf&eacute; - &amp;lt; - &#x1F600; - &nosuch;</p>",
             '<p data-id="heroBioRoles">Carry</p>', "<p class='x' id='heroBioRoles'>Carry</p>"]
    rows = spark.createDataFrame([(i, p) for i, p in enumerate(pages)], "n int, html string")
    found = {r[0]: r[1] for r in rows.select("n", html.role_list("html")).collect()}
    assert found == {0: ["A \u2013 B", "Caf\u00e9", "&lt;", "\U0001f600", "&nosuch;"], 1: None, 2: ["Carry"]}
