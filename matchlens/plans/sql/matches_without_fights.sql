SELECT DISTINCT g.match_id FROM games g
WHERE NOT EXISTS (SELECT 1 FROM teamfights t WHERE t.match_id = g.match_id)
