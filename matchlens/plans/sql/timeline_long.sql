WITH d AS (SELECT DISTINCT * FROM player_time)
SELECT match_id, times, 0 AS player_slot, gold_t_0 AS gold, lh_t_0 AS lh, xp_t_0 AS xp FROM d WHERE gold_t_0 IS NOT NULL OR lh_t_0 IS NOT NULL OR xp_t_0 IS NOT NULL
UNION ALL
SELECT match_id, times, 1 AS player_slot, gold_t_1 AS gold, lh_t_1 AS lh, xp_t_1 AS xp FROM d WHERE gold_t_1 IS NOT NULL OR lh_t_1 IS NOT NULL OR xp_t_1 IS NOT NULL
UNION ALL
SELECT match_id, times, 2 AS player_slot, gold_t_2 AS gold, lh_t_2 AS lh, xp_t_2 AS xp FROM d WHERE gold_t_2 IS NOT NULL OR lh_t_2 IS NOT NULL OR xp_t_2 IS NOT NULL
UNION ALL
SELECT match_id, times, 3 AS player_slot, gold_t_3 AS gold, lh_t_3 AS lh, xp_t_3 AS xp FROM d WHERE gold_t_3 IS NOT NULL OR lh_t_3 IS NOT NULL OR xp_t_3 IS NOT NULL
UNION ALL
SELECT match_id, times, 4 AS player_slot, gold_t_4 AS gold, lh_t_4 AS lh, xp_t_4 AS xp FROM d WHERE gold_t_4 IS NOT NULL OR lh_t_4 IS NOT NULL OR xp_t_4 IS NOT NULL
UNION ALL
SELECT match_id, times, 128 AS player_slot, gold_t_128 AS gold, lh_t_128 AS lh, xp_t_128 AS xp FROM d WHERE gold_t_128 IS NOT NULL OR lh_t_128 IS NOT NULL OR xp_t_128 IS NOT NULL
UNION ALL
SELECT match_id, times, 129 AS player_slot, gold_t_129 AS gold, lh_t_129 AS lh, xp_t_129 AS xp FROM d WHERE gold_t_129 IS NOT NULL OR lh_t_129 IS NOT NULL OR xp_t_129 IS NOT NULL
UNION ALL
SELECT match_id, times, 130 AS player_slot, gold_t_130 AS gold, lh_t_130 AS lh, xp_t_130 AS xp FROM d WHERE gold_t_130 IS NOT NULL OR lh_t_130 IS NOT NULL OR xp_t_130 IS NOT NULL
UNION ALL
SELECT match_id, times, 131 AS player_slot, gold_t_131 AS gold, lh_t_131 AS lh, xp_t_131 AS xp FROM d WHERE gold_t_131 IS NOT NULL OR lh_t_131 IS NOT NULL OR xp_t_131 IS NOT NULL
UNION ALL
SELECT match_id, times, 132 AS player_slot, gold_t_132 AS gold, lh_t_132 AS lh, xp_t_132 AS xp FROM d WHERE gold_t_132 IS NOT NULL OR lh_t_132 IS NOT NULL OR xp_t_132 IS NOT NULL
