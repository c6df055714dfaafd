-- Outcome shares among labelled matches.
WITH labelled AS (SELECT match_id, CAST(radiant_win AS INTEGER) AS label
FROM (SELECT DISTINCT g.*
FROM games g
JOIN (SELECT match_id, max(ingested_at) AS latest FROM games GROUP BY match_id) l
  ON g.match_id = l.match_id AND g.ingested_at = l.latest) latest
WHERE radiant_win IS NOT NULL)
SELECT label = 1 AS radiant_win, count(*) AS matches,
       count(*) / sum(count(*)) OVER () AS share
FROM labelled GROUP BY 1
