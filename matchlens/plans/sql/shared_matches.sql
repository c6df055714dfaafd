WITH known AS (SELECT DISTINCT match_id, account_id, player_slot < 50 AS radiant FROM players WHERE account_id <> 0)
SELECT a.account_id AS account_a, b.account_id AS account_b, count(DISTINCT a.match_id) AS matches,
       count(DISTINCT CASE WHEN a.radiant = b.radiant THEN a.match_id END) AS same_side
FROM known a
JOIN known b ON a.match_id = b.match_id AND a.account_id < b.account_id
GROUP BY a.account_id, b.account_id
