"""Secret scan that links the parts of multipart credentials.

Some patterns are secrets on their own (``SURE``). Others are too common to
report alone: a login name, an unlabelled key, a short password, an endpoint.
Those weak candidates are reported only where the parts that complete them lie
within ``REACH`` characters in the same scope (blank lines separate scopes).

The link is an interval self-join of the parts of one document, run as a
range-framed window: each part looks at the parts around it, and no pair of
parts is ever written out.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from matchlens.llm.storage import body, documents

REACH = 200
ASSIGNED_LENGTH = 8


@dataclass(frozen=True)
class Part:
    """One kind of span: its name, pattern and role in a credential."""

    name: str
    pattern: str
    role: str


# Group 2 of an assignment is the assigned value. The access and hex patterns
# carry their least lengths, which finds the same runs as filtering afterwards.
SURE = (
    Part("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
         "secret"),
    Part("access", r"AKIA[A-Z0-9]{12,}", "identifier"),
    Part("hex", r"[0-9a-f]{32,}", "secret"),
)
WEAK = (
    Part("login", r"""(?i)\b(?:user(?:name)?|login|account|client_?id)["']?\x20*[:=]\x20*["']?[A-Za-z0-9@._-]+""",
         "identifier"),
    Part("key", r"(?<![A-Za-z0-9/+=_-])[A-Za-z0-9/+]{40}(?![A-Za-z0-9/+=_-])", "secret"),
    Part("endpoint", r"""https?://[^\s"'<>]+""", "endpoint"),
)
# An assignment whose value is too short to be reported on its own.
SHORT = Part("short", "", "secret")
BREAK = Part("break", r"\n[ \t]*\n", "break")
PARTS = (*SURE, *WEAK, SHORT, BREAK)
ORDER = {part.name: i for i, part in enumerate(PARTS)}


def _matches(text: Column, part: Part) -> Column:
    """Array of (kind, n, gap, size) for each match; gap counts the characters since the match before."""
    sure = F.lit(ORDER[part.name])
    kind = lambda match: sure
    if part.name == "assign":
        value = lambda match: F.length(F.regexp_extract(match, part.pattern, 2))
        kind = lambda match: F.when(value(match) >= ASSIGNED_LENGTH, sure).otherwise(F.lit(ORDER["short"]))
    found = F.regexp_extract_all(text, F.lit(part.pattern), F.lit(0))
    gaps = F.slice(F.split(text, part.pattern, -1), F.lit(1), F.size(found))
    rows = F.zip_with(found, gaps, lambda match, gap: F.struct(
        kind(match).alias("kind"), F.length(gap).alias("gap"), F.length(match).alias("size")))
    numbered = F.transform(rows, lambda row, n: F.struct(
        F.lit(part.name).alias("pattern"), row["kind"].alias("kind"), n.alias("n"),
        row["gap"].alias("gap"), row["size"].alias("size")))
    empty = F.array().cast("array<struct<pattern:string,kind:int,n:int,gap:int,size:int>>")
    return F.when(text.rlike(part.pattern), numbered).otherwise(empty)


def _is(*names: str) -> Column:
    return F.col("kind").isin(*[ORDER[name] for name in names])


def _role(role: str) -> Column:
    return _is(*[part.name for part in PARTS if part.role == role])


def find_secrets(docs: DataFrame, reach: int = REACH) -> DataFrame:
    """Secrets of every document: doc_id and ``found``, an ordered array of (start, kind, end).

    Positions count code points and ends are exclusive. A document without
    findings, with an empty or with a null text, has an empty array. Rows
    repeated with the same id and text give one row; an id with two texts has a
    row for each. Other columns of ``docs`` are ignored.
    """
    key = ["doc_id", "version"]
    text = F.col("text")
    matches = F.concat(*[_matches(text, part) for part in (*SURE, *WEAK, BREAK)])
    parts = (docs.select("doc_id", body().alias("text"))
             .select("doc_id", F.xxhash64("text").alias("version"), F.explode_outer(matches).alias("m"))
             .select(*key, "m.*").distinct()
             .repartition(*key))
    so_far = Window.partitionBy(*key, "pattern").orderBy("n")
    placed = parts.withColumn("end", F.sum(F.col("gap") + F.col("size")).over(so_far)) \
        .withColumn("start", F.col("end") - F.col("size"))
    before = Window.partitionBy(*key).orderBy("start", "kind").rowsBetween(Window.unboundedPreceding, 0)
    sure = _is(*[part.name for part in SURE])
    scoped = placed.withColumn("scope", F.count(F.when(_is("break"), 1)).over(before)) \
        .withColumn("covered", F.max(F.when(sure, F.col("end"))).over(before) >= F.col("end"))
    # Scopes are moved apart by more than the reach, so one frame covers one scope only.
    apart = scoped.withColumn("at", F.col("start") + F.col("scope") * (reach + 1))
    around = Window.partitionBy(*key).orderBy("at").rangeBetween(-reach, reach)
    near = {role: F.count(F.when(_role(role), 1)).over(around) > 0 for role in ("identifier", "secret")}
    linked = apart.select("*", near["identifier"].alias("by_identifier"), near["secret"].alias("by_secret"))
    complete = F.when(_role("secret"), F.col("by_identifier")).when(_role("identifier"), F.col("by_secret")) \
        .when(_role("endpoint"), F.col("by_identifier") & F.col("by_secret"))
    reported = sure | (complete & ~F.coalesce(F.col("covered"), F.lit(False)))
    span = F.struct(F.col("start"), F.col("kind"), F.col("end"))
    return linked.groupBy(*key).agg(F.sort_array(F.collect_list(F.when(reported, span))).alias("found")).drop("version")


def _listed(found: Column) -> Column:
    names = F.array(*[F.lit(part.name) for part in PARTS])
    return F.concat_ws(",", F.transform(found, lambda s: F.concat_ws(
        ":", F.get(names, s["kind"]), s["start"].cast("string"), s["end"].cast("string"))))


def secret_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets per document: counts of the sure kinds, a digest of their spans, and all spans."""
    found = find_secrets(documents(spark, data_dir))
    count = lambda name: F.size(F.filter("found", lambda s: s["kind"] == ORDER[name])).cast("long").alias(f"n_{name}")
    base = F.filter("found", lambda s: s["kind"] < len(SURE))
    return found.select("doc_id", *[count(part.name) for part in SURE],
                        F.sha2(_listed(base).cast("binary"), 256).alias("base_sha256"),
                        _listed(F.col("found")).alias("spans"))
