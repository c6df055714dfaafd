from matchlens.plans import reports
from tests.helpers import T0, tick, write_tables


def test_comeback_rate(spark, scratch):
    leads = {1: 500, 2: -200, 3: 0, 4: -50}
    games = [{"match_id": m, "start_time": T0, "ingested_at": T0, "radiant_win": True, "game_mode": 1, "cluster": 1}
             for m in leads]
    ticks = [tick(m, 60, gold_t_0=1000 + lead, gold_t_128=1000) for m, lead in leads.items()]
    write_tables(spark, scratch, {"games": games, "player_time": ticks + ticks[:1]})
    first, second = reports.comeback_rate(spark, scratch, [60, 120]).orderBy("horizon").collect()
    assert tuple(first) == (60, 4, 1, 2, 2 / 3)
    assert tuple(second) == (120, 0, 0, 0, None)
