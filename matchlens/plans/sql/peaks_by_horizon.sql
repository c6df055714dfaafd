WITH h AS (SELECT CAST(unnest(range(60, 601, 60)) AS INTEGER) AS horizon),
a AS (
  SELECT pt.match_id, h.horizon,
    max(pt.gold_t_0) AS gold_t_0,
    max(pt.lh_t_0) AS lh_t_0,
    max(pt.xp_t_0) AS xp_t_0,
    max(pt.gold_t_1) AS gold_t_1,
    max(pt.lh_t_1) AS lh_t_1,
    max(pt.xp_t_1) AS xp_t_1,
    max(pt.gold_t_2) AS gold_t_2,
    max(pt.lh_t_2) AS lh_t_2,
    max(pt.xp_t_2) AS xp_t_2,
    max(pt.gold_t_3) AS gold_t_3,
    max(pt.lh_t_3) AS lh_t_3,
    max(pt.xp_t_3) AS xp_t_3,
    max(pt.gold_t_4) AS gold_t_4,
    max(pt.lh_t_4) AS lh_t_4,
    max(pt.xp_t_4) AS xp_t_4,
    max(pt.gold_t_128) AS gold_t_128,
    max(pt.lh_t_128) AS lh_t_128,
    max(pt.xp_t_128) AS xp_t_128,
    max(pt.gold_t_129) AS gold_t_129,
    max(pt.lh_t_129) AS lh_t_129,
    max(pt.xp_t_129) AS xp_t_129,
    max(pt.gold_t_130) AS gold_t_130,
    max(pt.lh_t_130) AS lh_t_130,
    max(pt.xp_t_130) AS xp_t_130,
    max(pt.gold_t_131) AS gold_t_131,
    max(pt.lh_t_131) AS lh_t_131,
    max(pt.xp_t_131) AS xp_t_131,
    max(pt.gold_t_132) AS gold_t_132,
    max(pt.lh_t_132) AS lh_t_132,
    max(pt.xp_t_132) AS xp_t_132
  FROM player_time pt JOIN h ON pt.times <= h.horizon GROUP BY 1, 2)
SELECT match_id, horizon, 0 AS player_slot, gold_t_0 AS max_gold, lh_t_0 AS max_lh, xp_t_0 AS max_xp FROM a WHERE gold_t_0 IS NOT NULL OR lh_t_0 IS NOT NULL OR xp_t_0 IS NOT NULL
UNION ALL
SELECT match_id, horizon, 1 AS player_slot, gold_t_1 AS max_gold, lh_t_1 AS max_lh, xp_t_1 AS max_xp FROM a WHERE gold_t_1 IS NOT NULL OR lh_t_1 IS NOT NULL OR xp_t_1 IS NOT NULL
UNION ALL
SELECT match_id, horizon, 2 AS player_slot, gold_t_2 AS max_gold, lh_t_2 AS max_lh, xp_t_2 AS max_xp FROM a WHERE gold_t_2 IS NOT NULL OR lh_t_2 IS NOT NULL OR xp_t_2 IS NOT NULL
UNION ALL
SELECT match_id, horizon, 3 AS player_slot, gold_t_3 AS max_gold, lh_t_3 AS max_lh, xp_t_3 AS max_xp FROM a WHERE gold_t_3 IS NOT NULL OR lh_t_3 IS NOT NULL OR xp_t_3 IS NOT NULL
UNION ALL
SELECT match_id, horizon, 4 AS player_slot, gold_t_4 AS max_gold, lh_t_4 AS max_lh, xp_t_4 AS max_xp FROM a WHERE gold_t_4 IS NOT NULL OR lh_t_4 IS NOT NULL OR xp_t_4 IS NOT NULL
UNION ALL
SELECT match_id, horizon, 128 AS player_slot, gold_t_128 AS max_gold, lh_t_128 AS max_lh, xp_t_128 AS max_xp FROM a WHERE gold_t_128 IS NOT NULL OR lh_t_128 IS NOT NULL OR xp_t_128 IS NOT NULL
UNION ALL
SELECT match_id, horizon, 129 AS player_slot, gold_t_129 AS max_gold, lh_t_129 AS max_lh, xp_t_129 AS max_xp FROM a WHERE gold_t_129 IS NOT NULL OR lh_t_129 IS NOT NULL OR xp_t_129 IS NOT NULL
UNION ALL
SELECT match_id, horizon, 130 AS player_slot, gold_t_130 AS max_gold, lh_t_130 AS max_lh, xp_t_130 AS max_xp FROM a WHERE gold_t_130 IS NOT NULL OR lh_t_130 IS NOT NULL OR xp_t_130 IS NOT NULL
UNION ALL
SELECT match_id, horizon, 131 AS player_slot, gold_t_131 AS max_gold, lh_t_131 AS max_lh, xp_t_131 AS max_xp FROM a WHERE gold_t_131 IS NOT NULL OR lh_t_131 IS NOT NULL OR xp_t_131 IS NOT NULL
UNION ALL
SELECT match_id, horizon, 132 AS player_slot, gold_t_132 AS max_gold, lh_t_132 AS max_lh, xp_t_132 AS max_xp FROM a WHERE gold_t_132 IS NOT NULL OR lh_t_132 IS NOT NULL OR xp_t_132 IS NOT NULL
