WITH latest AS (
  SELECT DISTINCT g.match_id, CAST(g.start_time AT TIME ZONE 'UTC' AS DATE) AS day, g.radiant_win
  FROM games g
  JOIN (SELECT match_id, max(ingested_at) AS latest FROM games GROUP BY match_id) l
    ON g.match_id = l.match_id AND g.ingested_at = l.latest
  WHERE g.radiant_win IS NOT NULL),
days AS (SELECT day, count(*) AS matches FROM latest GROUP BY day),
picked AS (
  SELECT day, match_id, hero_id, max(CASE WHEN radiant_win = (player_slot < 50) THEN 1 ELSE 0 END) AS won
  FROM players JOIN latest USING (match_id)
  GROUP BY day, match_id, hero_id)
SELECT d.day, h.hero_id, d.matches, count(p.match_id) AS picks, coalesce(sum(p.won), 0)::BIGINT AS wins,
       count(p.match_id) / d.matches AS pick_rate, avg(p.won) AS win_rate
FROM days d
CROSS JOIN heroes h
LEFT JOIN picked p ON p.day = d.day AND p.hero_id = h.hero_id
GROUP BY d.day, h.hero_id, d.matches
