"""Name, slug, id and side expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Raw hero ids skip this value; ids above it move down by one in the corrected numbering.
MISSING_RAW_HERO_ID = 24
# Number of heroes in the corrected 1..N numbering.
NUM_HEROES = 112
# Player slots below this value belong to Radiant.
RADIANT_SLOT_LIMIT = 50
# Objective event slots (0..9) below this value belong to Radiant.
RADIANT_EVENT_SLOT_LIMIT = 5


def col_(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_radiant(slot: str | Column = "player_slot") -> Column:
    """True for Radiant player slots (below 50)."""
    return col_(slot) < RADIANT_SLOT_LIMIT


def corrected_hero_id(raw: str | Column = "hero_id") -> Column:
    """Close the gap in raw hero ids: below 24 stay, 24 is null, above drop by one."""
    raw = col_(raw)
    return (
        F.when(raw < MISSING_RAW_HERO_ID, raw)
        .when(raw > MISSING_RAW_HERO_ID, raw - 1)
        .otherwise(F.lit(None).cast("int"))
    )


def clean_name(name: str | Column) -> Column:
    """Trim white space and turn each inner run of white space into one '_'.

    Case, apostrophes, hyphens and non-ASCII letters are kept. Java's ``\\s``
    covers ASCII white space only, so Unicode spaces are listed as well.
    """
    ws = r"[\s\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
    trimmed = F.regexp_replace(col_(name), f"^{ws}+|{ws}+$", "")
    return F.regexp_replace(trimmed, f"{ws}+", "_")


def name_slug(name: str | Column) -> Column:
    """Page slug of a display name: the cleaned name without apostrophes."""
    return F.regexp_replace(clean_name(name), "'", "")


def url_slug(url: str | Column) -> Column:
    """Second-to-last '/'-separated part of a URL, keeping empty parts; null if absent."""
    parts = F.split(col_(url), "/", -1)
    return F.when(F.size(parts) >= 2, F.element_at(parts, -2))
