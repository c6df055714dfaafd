SELECT tp.match_id, tp.row_seq, tp.player_slot, tp.deaths
FROM (SELECT DISTINCT * FROM teamfights_players) tp
JOIN (SELECT match_id, count(*) AS n
  FROM (SELECT DISTINCT * FROM teamfights) WHERE "end" < 600 AND start IS NOT NULL GROUP BY 1) f USING (match_id)
WHERE tp.row_seq < 10 * f.n
