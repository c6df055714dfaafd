WITH p AS (SELECT match_id, player_slot, CASE WHEN hero_id < 24 THEN hero_id WHEN hero_id > 24 THEN hero_id - 1 END AS cid FROM players),
s AS (
  SELECT match_id,
         list(DISTINCT cid) FILTER (WHERE player_slot < 50 AND cid BETWEEN 1 AND 112) AS r,
         list(DISTINCT cid) FILTER (WHERE player_slot >= 50 AND cid BETWEEN 1 AND 112) AS d
  FROM p GROUP BY 1),
g AS (SELECT DISTINCT match_id FROM games)
SELECT g.match_id,
       list_transform(range(1, 113), lambda i: CAST(coalesce(list_contains(s.r, CAST(i AS INTEGER)), false) AS INTEGER)) AS radiant_picks,
       list_transform(range(1, 113), lambda i: CAST(coalesce(list_contains(s.d, CAST(i AS INTEGER)), false) AS INTEGER)) AS dire_picks
FROM g LEFT JOIN s USING (match_id)
