WITH s AS (SELECT p.match_id, p.player_slot < 50 AS radiant, l.label, list(DISTINCT p.hero_id ORDER BY p.hero_id) AS heroes
  FROM (SELECT DISTINCT * FROM players) p JOIN (SELECT match_id, CAST(radiant_win AS INTEGER) AS label
FROM (SELECT DISTINCT g.*
FROM games g
JOIN (SELECT match_id, max(ingested_at) AS latest FROM games GROUP BY match_id) l
  ON g.match_id = l.match_id AND g.ingested_at = l.latest) latest
WHERE radiant_win IS NOT NULL) l USING (match_id)
  WHERE p.hero_id > 0 GROUP BY 1, 2, 3),
r AS (SELECT unnest(heroes) AS hero_id, CASE WHEN radiant THEN 'radiant' ELSE 'dire' END AS side,
             CAST(label = CAST(radiant AS INTEGER) AS INTEGER) AS won FROM s),
a AS (SELECT hero_id, side, count(*) AS matches, CAST(sum(won) AS BIGINT) AS wins FROM r GROUP BY 1, 2)
SELECT a.hero_id, a.side, h.localized_name, a.matches, a.wins, a.wins / a.matches AS win_rate
FROM a LEFT JOIN heroes h USING (hero_id)
