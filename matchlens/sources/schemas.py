"""Declared schemas of the raw match tables and what each table promises.

Every reader selects columns by name and checks their types against these
schemas, so a feed that renames or retypes a column fails loudly instead of
shifting values into the wrong feature.
"""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# Player slots in timeline column order: Radiant 0..4, then Dire 128..132.
SLOTS = (0, 1, 2, 3, 4, 128, 129, 130, 131, 132)
RADIANT_SLOTS = SLOTS[:5]
DIRE_SLOTS = SLOTS[5:]
# Per-slot timeline metrics, in column order within a slot.
METRICS = ("gold", "lh", "xp")

# Curated role columns of hero_attributes, in column order (ties go to the earliest).
ROLES = ("carry", "hard_support", "farm_support", "offlane", "mid")


def _fields(spec: str) -> StructType:
    types = {
        "bigint": LongType(),
        "int": IntegerType(),
        "double": DoubleType(),
        "string": StringType(),
        "boolean": BooleanType(),
        "timestamp": TimestampType(),
    }
    fields = []
    for part in spec.split(","):
        name, typ = part.split()
        fields.append(StructField(name, types[typ], True))
    return StructType(fields)


def timeline_columns() -> list[str]:
    """The 30 per-slot timeline columns in table order (gold, lh, xp per slot)."""
    return [f"{m}_t_{s}" for s in SLOTS for m in METRICS]


GAMES = _fields(
    "match_id bigint, start_time timestamp, duration int, tower_status_radiant int, "
    "tower_status_dire int, barracks_status_radiant int, barracks_status_dire int, "
    "game_mode int, radiant_win boolean, negative_votes int, positive_votes int, "
    "cluster int, ingested_at timestamp"
)

PLAYER_STATS = (
    "gold", "gold_spent", "gold_per_min", "xp_per_min", "kills", "deaths", "assists",
    "denies", "last_hits", "stuns", "hero_damage", "hero_healing", "tower_damage",
    "level", "leaver_status", "xp_hero", "xp_creep", "gold_buyback",
)

PLAYERS = _fields(
    "match_id bigint, account_id bigint, hero_id int, player_slot int, gold int, "
    "gold_spent int, gold_per_min int, xp_per_min int, kills int, deaths int, assists int, "
    "denies int, last_hits int, stuns double, hero_damage int, hero_healing int, "
    "tower_damage int, level int, leaver_status int, xp_hero int, xp_creep int, "
    "gold_buyback int"
)

PLAYER_TIME = _fields(
    "match_id bigint, times int, " + ", ".join(f"{c} int" for c in timeline_columns())
)

TEAMFIGHTS = _fields("match_id bigint, start int, end int, last_death int, deaths int")

TEAMFIGHTS_PLAYERS = _fields(
    "match_id bigint, row_seq bigint, player_slot int, deaths int, buybacks int, "
    "damage int, healing int, gold_delta int, xp_start int, xp_end int"
)

OBJECTIVES = _fields(
    "match_id bigint, time int, subtype string, slot int, key string, player1 int, "
    "player2 int, team int, value int"
)

HEROES = _fields("hero_id int, name string, localized_name string")

HERO_ATTRIBUTES = _fields(
    "hero_id int, carry double, hard_support double, farm_support double, "
    "offlane double, mid double"
)

HERO_PAGES = _fields("url string, html string, fetched_at timestamp")

SCHEMAS: dict[str, StructType] = {
    "games": GAMES,
    "players": PLAYERS,
    "player_time": PLAYER_TIME,
    "teamfights": TEAMFIGHTS,
    "teamfights_players": TEAMFIGHTS_PLAYERS,
    "objectives": OBJECTIVES,
    "heroes": HEROES,
    "hero_attributes": HERO_ATTRIBUTES,
    "hero_pages": HERO_PAGES,
}

# Columns each feed guarantees to be filled.
NOT_NULL: dict[str, tuple[str, ...]] = {
    "games": ("match_id", "start_time", "game_mode", "cluster", "ingested_at"),
    "players": ("match_id", "account_id", "hero_id", "player_slot"),
    "player_time": ("match_id", "times"),
    "teamfights": ("match_id", "end", "last_death", "deaths"),
    "teamfights_players": ("match_id", "row_seq", "player_slot", "deaths"),
    "objectives": ("match_id", "time", "subtype"),
    "heroes": ("hero_id", "name", "localized_name"),
    "hero_attributes": ("hero_id", "carry", "hard_support", "farm_support", "offlane", "mid"),
    "hero_pages": ("url", "html", "fetched_at"),
}
