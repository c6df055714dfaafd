WITH w AS (WITH p AS (SELECT DISTINCT * FROM players),
j AS (SELECT p.match_id, p.player_slot, a.* EXCLUDE (hero_id) FROM p LEFT JOIN hero_attributes a USING (hero_id)),
s AS (SELECT match_id,
  sum(coalesce(carry, 0.0)) FILTER (WHERE player_slot < 50) AS carry_radiant,
  sum(coalesce(hard_support, 0.0)) FILTER (WHERE player_slot < 50) AS hard_support_radiant,
  sum(coalesce(farm_support, 0.0)) FILTER (WHERE player_slot < 50) AS farm_support_radiant,
  sum(coalesce(offlane, 0.0)) FILTER (WHERE player_slot < 50) AS offlane_radiant,
  sum(coalesce(mid, 0.0)) FILTER (WHERE player_slot < 50) AS mid_radiant,
  sum(coalesce(carry, 0.0)) FILTER (WHERE player_slot >= 50) AS carry_dire,
  sum(coalesce(hard_support, 0.0)) FILTER (WHERE player_slot >= 50) AS hard_support_dire,
  sum(coalesce(farm_support, 0.0)) FILTER (WHERE player_slot >= 50) AS farm_support_dire,
  sum(coalesce(offlane, 0.0)) FILTER (WHERE player_slot >= 50) AS offlane_dire,
  sum(coalesce(mid, 0.0)) FILTER (WHERE player_slot >= 50) AS mid_dire
  FROM j GROUP BY 1)
SELECT g.match_id,
  coalesce(s.carry_radiant, 0.0) AS carry_radiant,
  coalesce(s.hard_support_radiant, 0.0) AS hard_support_radiant,
  coalesce(s.farm_support_radiant, 0.0) AS farm_support_radiant,
  coalesce(s.offlane_radiant, 0.0) AS offlane_radiant,
  coalesce(s.mid_radiant, 0.0) AS mid_radiant,
  coalesce(s.carry_dire, 0.0) AS carry_dire,
  coalesce(s.hard_support_dire, 0.0) AS hard_support_dire,
  coalesce(s.farm_support_dire, 0.0) AS farm_support_dire,
  coalesce(s.offlane_dire, 0.0) AS offlane_dire,
  coalesce(s.mid_dire, 0.0) AS mid_dire
FROM (SELECT DISTINCT match_id FROM games) g LEFT JOIN s USING (match_id))
SELECT match_id, carry_radiant * hard_support_radiant AS carry_support_product_radiant,
       carry_dire * hard_support_dire AS carry_support_product_dire FROM w
