SELECT p.match_id, p.hero_id, p.player_slot, p.player_slot < 50 AS radiant_player, pr.primary_role AS role
FROM (SELECT DISTINCT match_id, hero_id, player_slot FROM players) p
LEFT JOIN (SELECT hero_id, CASE
  WHEN carry = greatest(carry, hard_support, farm_support, offlane, mid) THEN 'carry'
  WHEN hard_support = greatest(carry, hard_support, farm_support, offlane, mid) THEN 'hard_support'
  WHEN farm_support = greatest(carry, hard_support, farm_support, offlane, mid) THEN 'farm_support'
  WHEN offlane = greatest(carry, hard_support, farm_support, offlane, mid) THEN 'offlane'
  WHEN mid = greatest(carry, hard_support, farm_support, offlane, mid) THEN 'mid' END AS primary_role
FROM hero_attributes) pr USING (hero_id)
