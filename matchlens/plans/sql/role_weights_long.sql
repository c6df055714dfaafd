SELECT hero_id, 'carry' AS role, carry AS weight FROM hero_attributes
UNION ALL
SELECT hero_id, 'hard_support' AS role, hard_support AS weight FROM hero_attributes
UNION ALL
SELECT hero_id, 'farm_support' AS role, farm_support AS weight FROM hero_attributes
UNION ALL
SELECT hero_id, 'offlane' AS role, offlane AS weight FROM hero_attributes
UNION ALL
SELECT hero_id, 'mid' AS role, mid AS weight FROM hero_attributes
