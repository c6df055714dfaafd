"""Stored hero web pages: links, role lists, coverage and the role vocabulary."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from matchlens.functions import html
from matchlens.functions.names import name_slug, url_slug

HERO_LINK_CLASS = "heroPickerIconLink"
# Role names left out of the binary role vocabulary.
DROPPED_ROLES = ("Pusher", "Ranged", "Melee", "Durable", "Escape", "Jungler", "Nuker")


def page_links(pages: DataFrame, link_class: str = HERO_LINK_CLASS) -> DataFrame:
    """Distinct (page_url, link) for each anchor whose class list holds ``link_class``."""
    tags = pages.select(F.col("url").alias("page_url"), F.explode(html.anchor_tags("html")).alias("tag"))
    return (
        tags.where(F.array_contains(html.tag_classes("tag"), link_class))
        .select("page_url", html.tag_href("tag").alias("link"))
        .where(F.col("link").isNotNull())
        .distinct()
    )


def page_roles(pages: DataFrame) -> DataFrame:
    """Role list of every fetch whose page has a heroBioRoles paragraph."""
    return pages.select("url", "fetched_at", html.role_list("html").alias("roles")).where(
        F.col("roles").isNotNull()
    )


def pending_links(links: DataFrame, roles: DataFrame) -> DataFrame:
    """Distinct links with no fetch holding roles (never fetched, or error pages only)."""
    parsed = roles.select(F.col("url").alias("link"))
    return links.select("link").distinct().join(parsed, "link", "left_anti")


def url_slugs(pages: DataFrame) -> DataFrame:
    """Distinct stored URLs with their slug (second-to-last '/' part)."""
    return pages.select("url").distinct().select("url", url_slug("url").alias("slug"))


def roles_by_hero(links: DataFrame, roles: DataFrame, heroes: DataFrame) -> DataFrame:
    """Role list per hero link: the latest fetch with roles, keyed by slug and hero id."""
    latest = roles.groupBy("url").agg(F.max_by("roles", "fetched_at").alias("roles"))
    hero_slugs = heroes.select(name_slug("localized_name").alias("slug"), "hero_id")
    return (
        links.select("link").distinct()
        .join(latest, F.col("link") == F.col("url"), "inner")
        .select(url_slug("link").alias("slug"), "roles")
        .join(hero_slugs, "slug", "left")
        .select("slug", "hero_id", "roles")
    )


def role_vocabulary(by_hero: DataFrame, dropped: Sequence[str] = DROPPED_ROLES) -> DataFrame:
    """Sorted distinct roles except ``dropped``, with their 0-based position.

    The unpartitioned window ranks a handful of role names only.
    """
    roles = (
        by_hero.select(F.explode("roles").alias("role"))
        .where(~F.col("role").isin(list(dropped)))
        .distinct()
    )
    # Spark compares strings by their UTF-8 bytes, which is code-point order.
    return roles.select("role", (F.row_number().over(Window.orderBy("role")) - 1).cast("int")
                        .alias("position"))


def vocabulary_list(vocab: DataFrame) -> list[str]:
    """The vocabulary as a Python list in position order (a bounded dimension)."""
    return [r["role"] for r in vocab.orderBy("position").collect()]


def role_matrix(by_hero: DataFrame, vocab: Sequence[str]) -> DataFrame:
    """0/1 hero-by-role rows over the vocabulary, for links that resolved to a hero."""
    cells = F.array(*[
        F.struct(F.lit(r).alias("role"), F.array_contains("roles", r).cast("int").alias("has_role"))
        for r in vocab
    ]) if vocab else F.array().cast("array<struct<role:string,has_role:int>>")
    return by_hero.where(F.col("hero_id").isNotNull()).select("hero_id", F.inline(cells))
