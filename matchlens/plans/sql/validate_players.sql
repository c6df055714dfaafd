WITH d AS (SELECT DISTINCT * FROM players),
raw AS (SELECT match_id, count(*) AS n FROM players GROUP BY 1),
dc AS (
  SELECT match_id, count(*) AS nd,
         count(DISTINCT player_slot) FILTER (WHERE player_slot < 50) AS radiant_players,
         count(DISTINCT player_slot) FILTER (WHERE player_slot >= 50) AS dire_players,
         count(DISTINCT player_slot) FILTER (WHERE hero_id NOT IN (SELECT hero_id FROM heroes)) AS unknown_heroes,
         count(*) FILTER (WHERE account_id = 0) AS anonymous
  FROM d GROUP BY 1),
rp AS (
  SELECT match_id, count(*) AS repeated_picks FROM (
    SELECT match_id, player_slot < 50 AS side, hero_id FROM d WHERE hero_id <> 0
    GROUP BY 1, 2, 3 HAVING count(*) > 1) GROUP BY 1)
SELECT dc.match_id, CAST(radiant_players AS INTEGER) AS radiant_players,
       CAST(dire_players AS INTEGER) AS dire_players,
       CAST(raw.n - dc.nd AS BIGINT) AS repeated_rows,
       CAST(unknown_heroes AS INTEGER) AS unknown_heroes,
       CAST(coalesce(rp.repeated_picks, 0) AS INTEGER) AS repeated_picks,
       CAST(anonymous AS INTEGER) AS anonymous
FROM dc JOIN raw USING (match_id) LEFT JOIN rp USING (match_id)
