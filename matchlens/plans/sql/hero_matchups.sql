WITH s AS (SELECT p.match_id, p.player_slot < 50 AS radiant, l.label, list(DISTINCT p.hero_id ORDER BY p.hero_id) AS heroes
  FROM (SELECT DISTINCT * FROM players) p JOIN (SELECT match_id, CAST(radiant_win AS INTEGER) AS label
FROM (SELECT DISTINCT g.*
FROM games g
JOIN (SELECT match_id, max(ingested_at) AS latest FROM games GROUP BY match_id) l
  ON g.match_id = l.match_id AND g.ingested_at = l.latest) latest
WHERE radiant_win IS NOT NULL) l USING (match_id)
  WHERE p.hero_id > 0 GROUP BY 1, 2, 3),
h AS (SELECT match_id, radiant, CAST(label = CAST(radiant AS INTEGER) AS INTEGER) AS won, unnest(heroes) AS hero FROM s),
pairs AS (SELECT a.hero AS hero_id, b.hero AS enemy_hero_id, a.won FROM h a JOIN h b
          ON a.match_id = b.match_id AND a.radiant <> b.radiant)
SELECT hero_id, enemy_hero_id, count(*) AS matches, CAST(sum(won) AS BIGINT) AS wins, sum(won) / count(*) AS win_rate
FROM pairs GROUP BY 1, 2
