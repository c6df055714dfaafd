SELECT carry_status, count(*) AS matches, CAST(sum(label) AS BIGINT) AS radiant_wins,
       sum(label) / count(*) AS radiant_win_rate
FROM (SELECT match_id, CAST(radiant_win AS INTEGER) AS label
FROM (SELECT DISTINCT g.*
FROM games g
JOIN (SELECT match_id, max(ingested_at) AS latest FROM games GROUP BY match_id) l
  ON g.match_id = l.match_id AND g.ingested_at = l.latest) latest
WHERE radiant_win IS NOT NULL) l JOIN (SELECT match_id, CASE WHEN rad_carry IS NULL OR dire_carry IS NULL THEN -1 WHEN rad_carry > dire_carry THEN 1 ELSE 0 END AS carry_status, CAST(CASE WHEN rad_carry IS NULL OR dire_carry IS NULL THEN -1 WHEN rad_carry > dire_carry THEN 1 ELSE 0 END = 1 AS INTEGER) AS radiant_lead,
       CAST(CASE WHEN rad_carry IS NULL OR dire_carry IS NULL THEN -1 WHEN rad_carry > dire_carry THEN 1 ELSE 0 END = 0 AS INTEGER) AS dire_lead FROM (SELECT match_id,
       max(max_gold) FILTER (WHERE radiant_player) AS rad_max,
       max(max_gold) FILTER (WHERE NOT radiant_player) AS dire_max,
       max(max_gold) FILTER (WHERE radiant_player AND role = 'carry') AS rad_carry,
       max(max_gold) FILTER (WHERE NOT radiant_player AND role = 'carry') AS dire_carry
FROM (SELECT match_id, player_slot, hero_id, radiant_player, role, max_gold,
       max_gold - avg(max_gold) OVER (PARTITION BY match_id) AS max_gold_diff_from_match_mean
FROM (SELECT p.match_id, p.hero_id, p.player_slot, p.player_slot < 50 AS radiant_player, pr.primary_role AS role
FROM (SELECT DISTINCT match_id, hero_id, player_slot FROM players) p
LEFT JOIN (SELECT hero_id, CASE
  WHEN carry = greatest(carry, hard_support, farm_support, offlane, mid) THEN 'carry'
  WHEN hard_support = greatest(carry, hard_support, farm_support, offlane, mid) THEN 'hard_support'
  WHEN farm_support = greatest(carry, hard_support, farm_support, offlane, mid) THEN 'farm_support'
  WHEN offlane = greatest(carry, hard_support, farm_support, offlane, mid) THEN 'offlane'
  WHEN mid = greatest(carry, hard_support, farm_support, offlane, mid) THEN 'mid' END AS primary_role
FROM hero_attributes) pr USING (hero_id)) pr JOIN (WITH peaks AS (SELECT match_id,
  max(gold_t_0) AS gold_t_0,
  max(lh_t_0) AS lh_t_0,
  max(xp_t_0) AS xp_t_0,
  max(gold_t_1) AS gold_t_1,
  max(lh_t_1) AS lh_t_1,
  max(xp_t_1) AS xp_t_1,
  max(gold_t_2) AS gold_t_2,
  max(lh_t_2) AS lh_t_2,
  max(xp_t_2) AS xp_t_2,
  max(gold_t_3) AS gold_t_3,
  max(lh_t_3) AS lh_t_3,
  max(xp_t_3) AS xp_t_3,
  max(gold_t_4) AS gold_t_4,
  max(lh_t_4) AS lh_t_4,
  max(xp_t_4) AS xp_t_4,
  max(gold_t_128) AS gold_t_128,
  max(lh_t_128) AS lh_t_128,
  max(xp_t_128) AS xp_t_128,
  max(gold_t_129) AS gold_t_129,
  max(lh_t_129) AS lh_t_129,
  max(xp_t_129) AS xp_t_129,
  max(gold_t_130) AS gold_t_130,
  max(lh_t_130) AS lh_t_130,
  max(xp_t_130) AS xp_t_130,
  max(gold_t_131) AS gold_t_131,
  max(lh_t_131) AS lh_t_131,
  max(xp_t_131) AS xp_t_131,
  max(gold_t_132) AS gold_t_132,
  max(lh_t_132) AS lh_t_132,
  max(xp_t_132) AS xp_t_132
FROM player_time WHERE times <= 600 GROUP BY match_id)
SELECT match_id, 0 AS player_slot, gold_t_0 AS max_gold FROM peaks WHERE gold_t_0 IS NOT NULL
UNION ALL
SELECT match_id, 1 AS player_slot, gold_t_1 AS max_gold FROM peaks WHERE gold_t_1 IS NOT NULL
UNION ALL
SELECT match_id, 2 AS player_slot, gold_t_2 AS max_gold FROM peaks WHERE gold_t_2 IS NOT NULL
UNION ALL
SELECT match_id, 3 AS player_slot, gold_t_3 AS max_gold FROM peaks WHERE gold_t_3 IS NOT NULL
UNION ALL
SELECT match_id, 4 AS player_slot, gold_t_4 AS max_gold FROM peaks WHERE gold_t_4 IS NOT NULL
UNION ALL
SELECT match_id, 128 AS player_slot, gold_t_128 AS max_gold FROM peaks WHERE gold_t_128 IS NOT NULL
UNION ALL
SELECT match_id, 129 AS player_slot, gold_t_129 AS max_gold FROM peaks WHERE gold_t_129 IS NOT NULL
UNION ALL
SELECT match_id, 130 AS player_slot, gold_t_130 AS max_gold FROM peaks WHERE gold_t_130 IS NOT NULL
UNION ALL
SELECT match_id, 131 AS player_slot, gold_t_131 AS max_gold FROM peaks WHERE gold_t_131 IS NOT NULL
UNION ALL
SELECT match_id, 132 AS player_slot, gold_t_132 AS max_gold FROM peaks WHERE gold_t_132 IS NOT NULL) pg USING (match_id, player_slot)) rg GROUP BY 1) m) c USING (match_id) GROUP BY 1
