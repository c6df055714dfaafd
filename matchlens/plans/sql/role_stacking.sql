WITH pr AS (SELECT p.match_id, p.hero_id, p.player_slot, p.player_slot < 50 AS radiant_player, pr.primary_role AS role
FROM (SELECT DISTINCT match_id, hero_id, player_slot FROM players) p
LEFT JOIN (SELECT hero_id, CASE
  WHEN carry = greatest(carry, hard_support, farm_support, offlane, mid) THEN 'carry'
  WHEN hard_support = greatest(carry, hard_support, farm_support, offlane, mid) THEN 'hard_support'
  WHEN farm_support = greatest(carry, hard_support, farm_support, offlane, mid) THEN 'farm_support'
  WHEN offlane = greatest(carry, hard_support, farm_support, offlane, mid) THEN 'offlane'
  WHEN mid = greatest(carry, hard_support, farm_support, offlane, mid) THEN 'mid' END AS primary_role
FROM hero_attributes) pr USING (hero_id)),
c AS (SELECT match_id, radiant_player, role, count(*) AS n FROM pr WHERE role IS NOT NULL GROUP BY 1, 2, 3),
s AS (SELECT match_id, max(CASE WHEN radiant_player AND n >= 3 THEN 1 ELSE 0 END) AS r,
             max(CASE WHEN NOT radiant_player AND n >= 3 THEN 1 ELSE 0 END) AS d FROM c GROUP BY 1)
SELECT g.match_id, CAST(coalesce(s.r, 0) AS INTEGER) AS too_many_of_one_radiant,
       CAST(coalesce(s.d, 0) AS INTEGER) AS too_many_of_one_dire
FROM (SELECT DISTINCT match_id FROM games) g LEFT JOIN s USING (match_id)
