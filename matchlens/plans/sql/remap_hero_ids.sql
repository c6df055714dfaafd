WITH ids AS (
  SELECT hero_id AS raw_hero_id FROM players UNION SELECT hero_id FROM heroes
)
SELECT i.raw_hero_id,
       CASE WHEN i.raw_hero_id < 24 THEN i.raw_hero_id WHEN i.raw_hero_id > 24 THEN i.raw_hero_id - 1 END AS hero_id,
       h.localized_name
FROM ids i LEFT JOIN heroes h ON h.hero_id = i.raw_hero_id
