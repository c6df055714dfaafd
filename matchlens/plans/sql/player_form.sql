WITH latest AS (
  SELECT DISTINCT g.match_id, g.start_time, g.radiant_win
  FROM games g
  JOIN (SELECT match_id, max(ingested_at) AS latest FROM games GROUP BY match_id) l
    ON g.match_id = l.match_id AND g.ingested_at = l.latest),
known AS (
  SELECT DISTINCT match_id, player_slot, account_id, coalesce(gold_per_min, 0) AS gold, start_time, radiant_win
  FROM players JOIN latest USING (match_id)
  WHERE account_id <> 0)
SELECT k.match_id, k.player_slot, k.account_id, count(e.match_id) AS earlier_games,
       count(CASE WHEN e.radiant_win = (e.player_slot < 50) THEN 1 END) AS earlier_wins,
       avg(CASE WHEN e.radiant_win = (e.player_slot < 50) THEN 1.0 WHEN e.match_id IS NOT NULL THEN 0.0 END) AS win_rate,
       avg(e.gold) AS avg_gold_per_min
FROM known k
LEFT JOIN known e ON e.account_id = k.account_id AND e.start_time < k.start_time AND e.radiant_win IS NOT NULL
GROUP BY k.match_id, k.player_slot, k.account_id
