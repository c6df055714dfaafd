WITH d AS (SELECT DISTINCT * FROM player_time WHERE times <= 600),
l AS (SELECT match_id, gold_t_0 - lag(gold_t_0) OVER w AS g0, gold_t_1 - lag(gold_t_1) OVER w AS g1, gold_t_2 - lag(gold_t_2) OVER w AS g2, gold_t_3 - lag(gold_t_3) OVER w AS g3, gold_t_4 - lag(gold_t_4) OVER w AS g4, gold_t_128 - lag(gold_t_128) OVER w AS g128, gold_t_129 - lag(gold_t_129) OVER w AS g129, gold_t_130 - lag(gold_t_130) OVER w AS g130, gold_t_131 - lag(gold_t_131) OVER w AS g131, gold_t_132 - lag(gold_t_132) OVER w AS g132
      FROM d WINDOW w AS (PARTITION BY match_id ORDER BY times)),
k AS (SELECT * FROM l WHERE g0 IS NOT NULL AND g0 >= 0)
SELECT match_id,
  avg(g0 - 100) AS gold_t_0_mean,
  avg(g1 - 100) AS gold_t_1_mean,
  avg(g2 - 100) AS gold_t_2_mean,
  avg(g3 - 100) AS gold_t_3_mean,
  avg(g4 - 100) AS gold_t_4_mean,
  avg(g128 - 100) AS gold_t_128_mean,
  avg(g129 - 100) AS gold_t_129_mean,
  avg(g130 - 100) AS gold_t_130_mean,
  avg(g131 - 100) AS gold_t_131_mean,
  avg(g132 - 100) AS gold_t_132_mean,
  stddev_samp(g0 - 100) AS gold_t_0_std,
  stddev_samp(g1 - 100) AS gold_t_1_std,
  stddev_samp(g2 - 100) AS gold_t_2_std,
  stddev_samp(g3 - 100) AS gold_t_3_std,
  stddev_samp(g4 - 100) AS gold_t_4_std,
  stddev_samp(g128 - 100) AS gold_t_128_std,
  stddev_samp(g129 - 100) AS gold_t_129_std,
  stddev_samp(g130 - 100) AS gold_t_130_std,
  stddev_samp(g131 - 100) AS gold_t_131_std,
  stddev_samp(g132 - 100) AS gold_t_132_std
FROM k GROUP BY match_id
