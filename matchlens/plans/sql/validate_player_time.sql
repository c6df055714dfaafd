WITH raw AS (SELECT match_id, count(*) AS n FROM player_time GROUP BY 1),
d AS (SELECT DISTINCT * FROM player_time),
l AS (SELECT *, lag(lh_t_0) OVER w AS plh0, lag(xp_t_0) OVER w AS pxp0, lag(lh_t_1) OVER w AS plh1, lag(xp_t_1) OVER w AS pxp1, lag(lh_t_2) OVER w AS plh2, lag(xp_t_2) OVER w AS pxp2, lag(lh_t_3) OVER w AS plh3, lag(xp_t_3) OVER w AS pxp3, lag(lh_t_4) OVER w AS plh4, lag(xp_t_4) OVER w AS pxp4, lag(lh_t_128) OVER w AS plh128, lag(xp_t_128) OVER w AS pxp128, lag(lh_t_129) OVER w AS plh129, lag(xp_t_129) OVER w AS pxp129, lag(lh_t_130) OVER w AS plh130, lag(xp_t_130) OVER w AS pxp130, lag(lh_t_131) OVER w AS plh131, lag(xp_t_131) OVER w AS pxp131, lag(lh_t_132) OVER w AS plh132, lag(xp_t_132) OVER w AS pxp132
      FROM d WINDOW w AS (PARTITION BY match_id ORDER BY times)),
agg AS (
  SELECT match_id, count(*) AS ticks, max(times) AS last_time,
    (CASE WHEN count(gold_t_0) + count(lh_t_0) + count(xp_t_0) = 0 THEN 1 ELSE 0 END) +
    (CASE WHEN count(gold_t_1) + count(lh_t_1) + count(xp_t_1) = 0 THEN 1 ELSE 0 END) +
    (CASE WHEN count(gold_t_2) + count(lh_t_2) + count(xp_t_2) = 0 THEN 1 ELSE 0 END) +
    (CASE WHEN count(gold_t_3) + count(lh_t_3) + count(xp_t_3) = 0 THEN 1 ELSE 0 END) +
    (CASE WHEN count(gold_t_4) + count(lh_t_4) + count(xp_t_4) = 0 THEN 1 ELSE 0 END) +
    (CASE WHEN count(gold_t_128) + count(lh_t_128) + count(xp_t_128) = 0 THEN 1 ELSE 0 END) +
    (CASE WHEN count(gold_t_129) + count(lh_t_129) + count(xp_t_129) = 0 THEN 1 ELSE 0 END) +
    (CASE WHEN count(gold_t_130) + count(lh_t_130) + count(xp_t_130) = 0 THEN 1 ELSE 0 END) +
    (CASE WHEN count(gold_t_131) + count(lh_t_131) + count(xp_t_131) = 0 THEN 1 ELSE 0 END) +
    (CASE WHEN count(gold_t_132) + count(lh_t_132) + count(xp_t_132) = 0 THEN 1 ELSE 0 END) AS empty_slots,
    sum((CASE WHEN lh_t_0 < plh0 THEN 1 ELSE 0 END) + (CASE WHEN lh_t_1 < plh1 THEN 1 ELSE 0 END) + (CASE WHEN lh_t_2 < plh2 THEN 1 ELSE 0 END) + (CASE WHEN lh_t_3 < plh3 THEN 1 ELSE 0 END) + (CASE WHEN lh_t_4 < plh4 THEN 1 ELSE 0 END) + (CASE WHEN lh_t_128 < plh128 THEN 1 ELSE 0 END) + (CASE WHEN lh_t_129 < plh129 THEN 1 ELSE 0 END) + (CASE WHEN lh_t_130 < plh130 THEN 1 ELSE 0 END) + (CASE WHEN lh_t_131 < plh131 THEN 1 ELSE 0 END) + (CASE WHEN lh_t_132 < plh132 THEN 1 ELSE 0 END)) AS lh_drops,
    sum((CASE WHEN xp_t_0 < pxp0 THEN 1 ELSE 0 END) + (CASE WHEN xp_t_1 < pxp1 THEN 1 ELSE 0 END) + (CASE WHEN xp_t_2 < pxp2 THEN 1 ELSE 0 END) + (CASE WHEN xp_t_3 < pxp3 THEN 1 ELSE 0 END) + (CASE WHEN xp_t_4 < pxp4 THEN 1 ELSE 0 END) + (CASE WHEN xp_t_128 < pxp128 THEN 1 ELSE 0 END) + (CASE WHEN xp_t_129 < pxp129 THEN 1 ELSE 0 END) + (CASE WHEN xp_t_130 < pxp130 THEN 1 ELSE 0 END) + (CASE WHEN xp_t_131 < pxp131 THEN 1 ELSE 0 END) + (CASE WHEN xp_t_132 < pxp132 THEN 1 ELSE 0 END)) AS xp_drops
  FROM l GROUP BY 1),
og AS (
  SELECT d.match_id, count(*) AS off_grid
  FROM d JOIN agg USING (match_id)
  WHERE d.times % 60 <> 0 AND d.times <> agg.last_time GROUP BY 1)
SELECT agg.match_id, CAST(ticks AS BIGINT) AS ticks, CAST(raw.n - ticks AS BIGINT) AS repeated_rows,
       CAST(empty_slots AS INTEGER) AS empty_slots, CAST(lh_drops AS BIGINT) AS lh_drops,
       CAST(xp_drops AS BIGINT) AS xp_drops, CAST(coalesce(og.off_grid, 0) AS BIGINT) AS off_grid_ticks,
       last_time
FROM agg JOIN raw USING (match_id) LEFT JOIN og USING (match_id)
