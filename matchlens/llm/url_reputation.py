"""URL filter by empirical-Bayes host reputation, with explicit rules on top.

Hosts are first told apart by whether their name holds an unwanted word. Among
hosts alike in that, each host's share of bad pages is shrunk towards its
registered domain, that domain towards its suffix, and the suffix towards all
such hosts, which are shrunk towards the whole crawl. The strength
of each step is estimated from how much the groups of that level differ beyond
chance (beta-binomial moments). A host is blocked when even the lower bound of
its posterior share is above the limit, so a host with few pages is judged by
its relatives and a single bad page blocks nobody.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from matchlens.llm.storage import stored
from matchlens.sources.tables import table_path

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
# (host, path prefix, verdict); a rule holds for its host and all subdomains.
RULES = (
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
)
# Second-level labels below a country code under which domains are registered.
SHARED_LABELS = ("ac", "co", "com", "edu", "gov", "net", "org")
BAD_SHARE_LIMIT = 0.5
# One-sided 95% bound.
BOUND_DEVIATIONS = 1.645
LEVELS = (("unwanted",), ("unwanted", "suffix"), ("unwanted", "domain"), ("host",))
# Words of gambling, adult, pill, spam and tracking sites: long ones anywhere in a host name, short
# ones only between dots, hyphens and digits, where they are no part of another word.
UNWANTED_NAME = (r"casino|poker|jackpot|gambling|porn|viagra|cialis|malware|phishing"
                 r"|(^|[^a-z])(bets?|betting|slots?|adults?|sex|xxx|escorts?|pills?|spam|ads?|adserver|track|tracker|tracking|warez)([^a-z]|$)")


def split_url(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a URL; both empty without ``://`` or for null."""
    pattern = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    text = F.coalesce(url, F.lit(""))
    return F.translate(F.regexp_extract(text, pattern, 1), UPPER, LOWER), F.regexp_extract(text, pattern, 2)


def registered_domain(host: Column) -> tuple[Column, Column]:
    """The registered domain of ``host`` and the suffix it was registered under.

    Addresses made of numbers and single labels are their own domain and suffix.
    """
    labels = F.split(host, r"\.")
    shared = (F.size(labels) > 2) & (F.length(F.element_at(labels, -1)) == 2) \
        & F.element_at(labels, -2).isin(*SHARED_LABELS)
    single = (F.size(labels) < 2) | host.rlike(r"^[0-9.:\[\]]*$")
    last = lambda n: F.substring_index(host, ".", -n)
    return (F.when(single, host).when(shared, last(3)).otherwise(last(2)),
            F.when(single, host).when(shared, last(2)).otherwise(last(1)))


def match_rule(host: Column, path: Column, rules: Sequence[tuple[str, str, str]] = RULES) -> tuple[Column, Column]:
    """The longest fitting rule (host and path joined) and its verdict, or nulls."""
    rule, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for rule_host, rule_path, outcome in sorted(rules, key=lambda r: len(r[0] + r[1])):
        fits = ((host == rule_host) | host.endswith(f".{rule_host}")) & path.startswith(rule_path)
        rule = F.when(fits, F.lit(rule_host + rule_path)).otherwise(rule)
        verdict = F.when(fits, F.lit(outcome)).otherwise(verdict)
    return rule, verdict


def unwanted_name(host: Column) -> Column:
    """Whether a lower-case host name holds an unwanted word."""
    return host.rlike(UNWANTED_NAME)


def page_outcome(url: Column, rules: Sequence[tuple[str, str, str]] = RULES) -> Column:
    """1 for a page on a host with an unwanted name or blocked by a rule, else 0."""
    host, path = split_url(url)
    blocked = F.coalesce(match_rule(host, path, rules)[1] == "block", F.lit(False))
    return (unwanted_name(host) | blocked).cast("int")


def _strength(groups: DataFrame) -> float:
    """Prior weight, in pages, of a parent's share: high where its groups hardly differ.

    ``groups`` has n labelled pages, k bad ones and the parent's ``share``.
    """
    noise = F.col("share") * (1 - F.col("share"))
    row = groups.where("n > 0").agg(
        F.sum("n").alias("n"), F.count(F.lit(1)).alias("groups"), F.sum(F.col("n") * F.col("n")).alias("squares"),
        F.sum(F.pow(F.col("k") / F.col("n") - F.col("share"), 2) * F.col("n")).alias("spread"),
        F.avg(noise).alias("noise")).first()
    if not row["n"] or row["groups"] < 2 or not row["noise"]:
        return 1.0
    between = (row["spread"] - (row["groups"] - 1) * row["noise"]) / max(row["n"] - row["squares"] / row["n"], 1e-9)
    return float(min(max(row["noise"] / max(between, 1e-9) - 1, 1.0), 1e6))


def host_reputation(outcomes: DataFrame) -> DataFrame:
    """Posterior share of bad pages per host: host, pages, bad_pages, bad_share, lower_bound.

    ``outcomes`` has host and bad (1, 0 or null where unlabelled). Hosts without
    a labelled page take their relatives' share. Rows count as often as they
    occur. Without any label the share is one half with a low lower bound.
    """
    domain, suffix = registered_domain(F.col("host"))
    hosts = outcomes.groupBy("host").agg(F.count("bad").alias("n"), F.coalesce(F.sum("bad"), F.lit(0)).alias("k")) \
        .withColumns({"domain": domain, "suffix": suffix, "unwanted": unwanted_name(F.col("host"))})
    hosts = stored(outcomes.sparkSession, hosts, "host_outcomes")
    total = hosts.agg(F.sum("n").alias("n"), F.sum("k").alias("k")).first()
    # One bad and one good page are added so that the crawl's share is never 0 or 1.
    shares = hosts.withColumn("share", F.lit(((total["k"] or 0) + 1) / ((total["n"] or 0) + 2)))
    for level in LEVELS:
        groups = shares.groupBy(*level).agg(F.sum("n").alias("n"), F.sum("k").alias("k"), F.first("share").alias("share"))
        weight = F.lit(_strength(groups))
        bad = weight * F.col("share") + F.col("k")
        all_pages = weight + F.col("n")
        mean = bad / all_pages
        judged = groups.select(*level, mean.alias("share"),
                               (mean - BOUND_DEVIATIONS * F.sqrt(mean * (1 - mean) / (all_pages + 1))).alias("lower_bound"))
        shares = shares.drop("share", "lower_bound").join(judged, list(level))
    return shares.select("host", F.col("n").alias("pages"), F.col("k").alias("bad_pages"),
                         F.col("share").alias("bad_share"), "lower_bound")


def judge_urls(pages: DataFrame, rules: Sequence[tuple[str, str, str]] = RULES,
               limit: float = BAD_SHARE_LIMIT) -> DataFrame:
    """Verdict for every page: page_id, host, path, rule, verdict, bad_share, lower_bound.

    ``pages`` has page_id, url and bad. Null and malformed URLs share the empty
    host. Every input row has one output row, repeated ones too.
    """
    host, path = split_url(F.col("url"))
    split = pages.select("page_id", host.alias("host"), path.alias("path"), "bad")
    rule, verdict = match_rule(F.col("host"), F.col("path"), rules)
    judged = split.drop("bad").join(host_reputation(split).select("host", "bad_share", "lower_bound"), "host", "left")
    own = F.when(F.col("lower_bound") > limit, F.lit("block")).otherwise(F.lit("allow"))
    return judged.select("page_id", "host", "path", rule.alias("rule"), F.coalesce(verdict, own).alias("verdict"),
                         "bad_share", "lower_bound")


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block every URL of ``pages``; hosts are judged by their names and the pages that rules block."""
    pages = spark.read.parquet(table_path(data_dir, "pages"))
    return judge_urls(pages.select("page_id", "url", page_outcome(F.col("url")).alias("bad")))
