WITH d AS (SELECT DISTINCT * FROM player_time),
s AS (SELECT match_id, times, CASE WHEN gold_t_0 IS NULL AND gold_t_1 IS NULL AND gold_t_2 IS NULL AND gold_t_3 IS NULL AND gold_t_4 IS NULL THEN NULL ELSE coalesce(CAST(gold_t_0 AS BIGINT), 0) + coalesce(CAST(gold_t_1 AS BIGINT), 0) + coalesce(CAST(gold_t_2 AS BIGINT), 0) + coalesce(CAST(gold_t_3 AS BIGINT), 0) + coalesce(CAST(gold_t_4 AS BIGINT), 0) END AS radiant_gold, CASE WHEN gold_t_128 IS NULL AND gold_t_129 IS NULL AND gold_t_130 IS NULL AND gold_t_131 IS NULL AND gold_t_132 IS NULL THEN NULL ELSE coalesce(CAST(gold_t_128 AS BIGINT), 0) + coalesce(CAST(gold_t_129 AS BIGINT), 0) + coalesce(CAST(gold_t_130 AS BIGINT), 0) + coalesce(CAST(gold_t_131 AS BIGINT), 0) + coalesce(CAST(gold_t_132 AS BIGINT), 0) END AS dire_gold FROM d)
SELECT match_id, times, radiant_gold, dire_gold, radiant_gold - dire_gold AS gold_lead FROM s
