WITH d AS (SELECT DISTINCT * FROM player_time),
l AS (SELECT *, lag(gold_t_0) OVER w AS p0, lag(gold_t_1) OVER w AS p1, lag(gold_t_2) OVER w AS p2, lag(gold_t_3) OVER w AS p3, lag(gold_t_4) OVER w AS p4, lag(gold_t_128) OVER w AS p128, lag(gold_t_129) OVER w AS p129, lag(gold_t_130) OVER w AS p130, lag(gold_t_131) OVER w AS p131, lag(gold_t_132) OVER w AS p132 FROM d WINDOW w AS (PARTITION BY match_id ORDER BY times))
SELECT match_id, 0 AS player_slot, times, gold_t_0 AS gold, gold_t_0 - p0 AS gold_delta FROM l WHERE gold_t_0 IS NOT NULL
UNION ALL
SELECT match_id, 1 AS player_slot, times, gold_t_1 AS gold, gold_t_1 - p1 AS gold_delta FROM l WHERE gold_t_1 IS NOT NULL
UNION ALL
SELECT match_id, 2 AS player_slot, times, gold_t_2 AS gold, gold_t_2 - p2 AS gold_delta FROM l WHERE gold_t_2 IS NOT NULL
UNION ALL
SELECT match_id, 3 AS player_slot, times, gold_t_3 AS gold, gold_t_3 - p3 AS gold_delta FROM l WHERE gold_t_3 IS NOT NULL
UNION ALL
SELECT match_id, 4 AS player_slot, times, gold_t_4 AS gold, gold_t_4 - p4 AS gold_delta FROM l WHERE gold_t_4 IS NOT NULL
UNION ALL
SELECT match_id, 128 AS player_slot, times, gold_t_128 AS gold, gold_t_128 - p128 AS gold_delta FROM l WHERE gold_t_128 IS NOT NULL
UNION ALL
SELECT match_id, 129 AS player_slot, times, gold_t_129 AS gold, gold_t_129 - p129 AS gold_delta FROM l WHERE gold_t_129 IS NOT NULL
UNION ALL
SELECT match_id, 130 AS player_slot, times, gold_t_130 AS gold, gold_t_130 - p130 AS gold_delta FROM l WHERE gold_t_130 IS NOT NULL
UNION ALL
SELECT match_id, 131 AS player_slot, times, gold_t_131 AS gold, gold_t_131 - p131 AS gold_delta FROM l WHERE gold_t_131 IS NOT NULL
UNION ALL
SELECT match_id, 132 AS player_slot, times, gold_t_132 AS gold, gold_t_132 - p132 AS gold_delta FROM l WHERE gold_t_132 IS NOT NULL
