SELECT DISTINCT g.*
FROM games g
JOIN (SELECT match_id, max(ingested_at) AS latest FROM games GROUP BY match_id) l
  ON g.match_id = l.match_id AND g.ingested_at = l.latest
