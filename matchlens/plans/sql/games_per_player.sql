SELECT account_id, count(DISTINCT match_id) AS matches, count(DISTINCT match_id) > 100 AS over_100
FROM players WHERE account_id <> 0 GROUP BY 1
