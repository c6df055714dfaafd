WITH g AS (SELECT DISTINCT match_id FROM games),
f AS (SELECT match_id, count(*) AS n
  FROM (SELECT DISTINCT * FROM teamfights) WHERE "end" < 600 AND start IS NOT NULL GROUP BY 1)
SELECT g.match_id, CAST(coalesce(f.n, 0) AS BIGINT) AS fights FROM g LEFT JOIN f USING (match_id)
