"""Feature sets: per-match numeric blocks assembled into one ``array<double>``.

Each block is keyed by ``match_id`` with a fixed width; the sets join blocks
on the key (one shuffle partitioning on ``match_id``) and concatenate them in
a single projection, so wide rows never pass through hundreds of columns.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchlens.functions.names import NUM_HEROES
from matchlens.operators import fights, games, objectives, players, roles, timeline
from matchlens.plans import reports
from matchlens.sources.schemas import SLOTS, timeline_columns
from matchlens.sources.tables import MatchTables

FEATURE_SETS = (
    "picks", "peaks", "growth", "deaths", "roles_binary", "roles_weighted",
    "first_blood", "stacking", "leads",
)


def _doubles(*cols: str | Column) -> Column:
    """Array of the columns as doubles, nulls as 0."""
    return F.array(*[F.coalesce((F.col(c) if isinstance(c, str) else c).cast("double"), F.lit(0.0))
                     for c in cols])


def _array_doubles(col: str) -> Column:
    return F.transform(F.col(col), lambda x: F.coalesce(x.cast("double"), F.lit(0.0)))


class Blocks:
    """The feature blocks of one data folder, each (match_id, values array<double>)."""

    def __init__(self, t: MatchTables, horizon: int = 600):
        self.t = t
        self.horizon = horizon
        self.spine = games.match_spine(t.games)
        self._vocab: list[str] | None = None

    def vocab(self) -> list[str]:
        if self._vocab is None:
            self._vocab = reports.hero_role_matrix(self.t)[1]
        return self._vocab

    def picks(self) -> DataFrame:
        hs = players.hero_selection(self.spine, self.t.raw("players"))
        return hs.select("match_id", F.concat(_array_doubles("radiant_picks"),
                                              _array_doubles("dire_picks")).alias("v"))

    def peaks(self) -> DataFrame:
        pk = timeline.peak_stats(self.t.raw("player_time"), self.horizon)
        return pk.select("match_id", _doubles(*timeline_columns()).alias("v"))

    def growth(self) -> DataFrame:
        gg = timeline.gold_growth(timeline.horizon_slice(self.t.raw("player_time"), self.horizon))
        names = [f"gold_t_{s}_mean" for s in SLOTS] + [f"gold_t_{s}_std" for s in SLOTS]
        return gg.select("match_id", _doubles(*names).alias("v"))

    def deaths(self) -> DataFrame:
        rows = fights.early_fight_rows(self.t.fight_deaths,
                                       fights.early_fights(self.t.teamfights, self.horizon))
        fd = fights.fight_deaths(self.spine, rows)
        return fd.select("match_id", _doubles("radiant_net_death_count",
                                              "dire_net_death_count").alias("v"))

    def composition_binary(self) -> DataFrame:
        matrix, vocab = reports.hero_role_matrix(self.t)
        self._vocab = vocab
        arr = roles.binary_composition_arrays(self.spine, self.t.picks, matrix, vocab)
        long = roles.team_composition_binary(self.spine, self.t.picks, matrix, vocab)
        ratio = roles.support_carry_ratio(long, self.spine)
        return arr.join(ratio, "match_id").select(
            "match_id",
            F.concat(_array_doubles("radiant_counts"), _array_doubles("dire_counts"),
                     _doubles("support_carry_ratio_radiant", "support_carry_ratio_dire")).alias("v"),
        )

    def composition_weighted(self) -> DataFrame:
        w = roles.team_composition_weighted(self.spine, self.t.picks, self.t.hero_attributes)
        prod = roles.carry_support_product(w)
        return w.join(prod, "match_id").select(
            "match_id",
            _doubles(*roles.composition_columns(), "carry_support_product_radiant",
                     "carry_support_product_dire").alias("v"),
        )

    def first_blood(self) -> DataFrame:
        fb = objectives.first_blood(self.t.raw("objectives"))
        flags = objectives.first_blood_flags(self.spine, fb)
        return flags.select("match_id", _doubles("radiant_first_blood", "dire_first_blood").alias("v"))

    def stacking(self) -> DataFrame:
        pr = roles.player_roles(self.t.picks, self.t.hero_attributes)
        st = roles.role_stacking(self.spine, pr)
        return st.select("match_id", _doubles("too_many_of_one_radiant",
                                              "too_many_of_one_dire").alias("v"))

    def leads(self) -> DataFrame:
        rl = roles.role_lead_features(self.spine, reports.role_gold_rows(self.t, self.horizon))
        return rl.select("match_id", _doubles("max_gold_comparison", "radiant_lead", "dire_lead",
                                              "mr", "md").alias("v"))


def block_plan(name: str) -> list[str]:
    """Block names of a feature set, in concatenation order."""
    peaks = ["picks", "peaks"]
    weighted = peaks + ["composition_weighted"]
    return {
        "picks": ["picks"],
        "peaks": peaks,
        "growth": ["picks", "growth"],
        "deaths": peaks + ["deaths"],
        "roles_binary": peaks + ["composition_binary"],
        "roles_weighted": weighted,
        "first_blood": weighted + ["first_blood"],
        "stacking": weighted + ["stacking"],
        "leads": peaks + ["leads"],
    }[name]


def block_width(blocks: Blocks, name: str) -> int:
    fixed = {
        "picks": 2 * NUM_HEROES, "peaks": len(timeline_columns()), "growth": 2 * len(SLOTS),
        "deaths": 2, "composition_weighted": 12, "first_blood": 2, "stacking": 2, "leads": 5,
    }
    if name == "composition_binary":
        return 2 * len(blocks.vocab()) + 2
    return fixed[name]


def assemble(keys: DataFrame, blocks: Blocks, names: list[str]) -> DataFrame:
    """Left-join the blocks to ``keys`` and concatenate them; missing blocks become zeros."""
    out = keys
    parts: list[Column] = []
    for i, name in enumerate(names):
        block: Callable[[], DataFrame] = getattr(blocks, name)
        b = block().withColumnRenamed("v", f"_b{i}")
        out = out.join(b, "match_id", "left")
        width = block_width(blocks, name)
        parts.append(F.coalesce(F.col(f"_b{i}"), F.array_repeat(F.lit(0.0), width)))
    return out.select(*keys.columns, F.concat(*parts).alias("features"))


def feature_matrix(t: MatchTables, feature_set: str = "peaks", horizon: int = 600,
                   keys: DataFrame | None = None) -> DataFrame:
    """(match_id, features array<double>, label double) for the labelled matches."""
    if feature_set not in FEATURE_SETS:
        raise ValueError(f"unknown feature set {feature_set!r}; choose one of {FEATURE_SETS}")
    blocks = Blocks(t, horizon)
    labelled = keys if keys is not None else reports.labelled_matches(t)
    m = assemble(labelled, blocks, block_plan(feature_set))
    return m.select("match_id", "features", F.col("label").cast("double").alias("label"))


def feature_width(t: MatchTables, feature_set: str) -> int:
    blocks = Blocks(t)
    return sum(block_width(blocks, b) for b in block_plan(feature_set))
