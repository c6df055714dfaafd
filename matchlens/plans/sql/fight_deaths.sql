WITH g AS (SELECT DISTINCT match_id FROM games),
r AS (SELECT tp.match_id, tp.row_seq, tp.player_slot, tp.deaths
FROM (SELECT DISTINCT * FROM teamfights_players) tp
JOIN (SELECT match_id, count(*) AS n
  FROM (SELECT DISTINCT * FROM teamfights) WHERE "end" < 600 AND start IS NOT NULL GROUP BY 1) f USING (match_id)
WHERE tp.row_seq < 10 * f.n),
s AS (SELECT match_id, sum(deaths) FILTER (WHERE player_slot < 50) AS rd,
             sum(deaths) FILTER (WHERE player_slot >= 50) AS dd FROM r GROUP BY 1)
SELECT g.match_id, CAST(coalesce(s.rd, 0) AS BIGINT) AS radiant_net_death_count,
       CAST(coalesce(s.dd, 0) AS BIGINT) AS dire_net_death_count
FROM g LEFT JOIN s USING (match_id)
