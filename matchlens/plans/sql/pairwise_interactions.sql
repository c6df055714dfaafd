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
SELECT match_id, 'carry_radiant-x-hard_support_radiant' AS name, 'carry_radiant' AS left_column, 'hard_support_radiant' AS right_column, carry_radiant * hard_support_radiant AS product FROM w
UNION ALL
SELECT match_id, 'carry_radiant-x-farm_support_radiant' AS name, 'carry_radiant' AS left_column, 'farm_support_radiant' AS right_column, carry_radiant * farm_support_radiant AS product FROM w
UNION ALL
SELECT match_id, 'carry_radiant-x-offlane_radiant' AS name, 'carry_radiant' AS left_column, 'offlane_radiant' AS right_column, carry_radiant * offlane_radiant AS product FROM w
UNION ALL
SELECT match_id, 'carry_radiant-x-mid_radiant' AS name, 'carry_radiant' AS left_column, 'mid_radiant' AS right_column, carry_radiant * mid_radiant AS product FROM w
UNION ALL
SELECT match_id, 'carry_radiant-x-carry_dire' AS name, 'carry_radiant' AS left_column, 'carry_dire' AS right_column, carry_radiant * carry_dire AS product FROM w
UNION ALL
SELECT match_id, 'carry_radiant-x-hard_support_dire' AS name, 'carry_radiant' AS left_column, 'hard_support_dire' AS right_column, carry_radiant * hard_support_dire AS product FROM w
UNION ALL
SELECT match_id, 'carry_radiant-x-farm_support_dire' AS name, 'carry_radiant' AS left_column, 'farm_support_dire' AS right_column, carry_radiant * farm_support_dire AS product FROM w
UNION ALL
SELECT match_id, 'carry_radiant-x-offlane_dire' AS name, 'carry_radiant' AS left_column, 'offlane_dire' AS right_column, carry_radiant * offlane_dire AS product FROM w
UNION ALL
SELECT match_id, 'carry_radiant-x-mid_dire' AS name, 'carry_radiant' AS left_column, 'mid_dire' AS right_column, carry_radiant * mid_dire AS product FROM w
UNION ALL
SELECT match_id, 'hard_support_radiant-x-farm_support_radiant' AS name, 'hard_support_radiant' AS left_column, 'farm_support_radiant' AS right_column, hard_support_radiant * farm_support_radiant AS product FROM w
UNION ALL
SELECT match_id, 'hard_support_radiant-x-offlane_radiant' AS name, 'hard_support_radiant' AS left_column, 'offlane_radiant' AS right_column, hard_support_radiant * offlane_radiant AS product FROM w
UNION ALL
SELECT match_id, 'hard_support_radiant-x-mid_radiant' AS name, 'hard_support_radiant' AS left_column, 'mid_radiant' AS right_column, hard_support_radiant * mid_radiant AS product FROM w
UNION ALL
SELECT match_id, 'hard_support_radiant-x-carry_dire' AS name, 'hard_support_radiant' AS left_column, 'carry_dire' AS right_column, hard_support_radiant * carry_dire AS product FROM w
UNION ALL
SELECT match_id, 'hard_support_radiant-x-hard_support_dire' AS name, 'hard_support_radiant' AS left_column, 'hard_support_dire' AS right_column, hard_support_radiant * hard_support_dire AS product FROM w
UNION ALL
SELECT match_id, 'hard_support_radiant-x-farm_support_dire' AS name, 'hard_support_radiant' AS left_column, 'farm_support_dire' AS right_column, hard_support_radiant * farm_support_dire AS product FROM w
UNION ALL
SELECT match_id, 'hard_support_radiant-x-offlane_dire' AS name, 'hard_support_radiant' AS left_column, 'offlane_dire' AS right_column, hard_support_radiant * offlane_dire AS product FROM w
UNION ALL
SELECT match_id, 'hard_support_radiant-x-mid_dire' AS name, 'hard_support_radiant' AS left_column, 'mid_dire' AS right_column, hard_support_radiant * mid_dire AS product FROM w
UNION ALL
SELECT match_id, 'farm_support_radiant-x-offlane_radiant' AS name, 'farm_support_radiant' AS left_column, 'offlane_radiant' AS right_column, farm_support_radiant * offlane_radiant AS product FROM w
UNION ALL
SELECT match_id, 'farm_support_radiant-x-mid_radiant' AS name, 'farm_support_radiant' AS left_column, 'mid_radiant' AS right_column, farm_support_radiant * mid_radiant AS product FROM w
UNION ALL
SELECT match_id, 'farm_support_radiant-x-carry_dire' AS name, 'farm_support_radiant' AS left_column, 'carry_dire' AS right_column, farm_support_radiant * carry_dire AS product FROM w
UNION ALL
SELECT match_id, 'farm_support_radiant-x-hard_support_dire' AS name, 'farm_support_radiant' AS left_column, 'hard_support_dire' AS right_column, farm_support_radiant * hard_support_dire AS product FROM w
UNION ALL
SELECT match_id, 'farm_support_radiant-x-farm_support_dire' AS name, 'farm_support_radiant' AS left_column, 'farm_support_dire' AS right_column, farm_support_radiant * farm_support_dire AS product FROM w
UNION ALL
SELECT match_id, 'farm_support_radiant-x-offlane_dire' AS name, 'farm_support_radiant' AS left_column, 'offlane_dire' AS right_column, farm_support_radiant * offlane_dire AS product FROM w
UNION ALL
SELECT match_id, 'farm_support_radiant-x-mid_dire' AS name, 'farm_support_radiant' AS left_column, 'mid_dire' AS right_column, farm_support_radiant * mid_dire AS product FROM w
UNION ALL
SELECT match_id, 'offlane_radiant-x-mid_radiant' AS name, 'offlane_radiant' AS left_column, 'mid_radiant' AS right_column, offlane_radiant * mid_radiant AS product FROM w
UNION ALL
SELECT match_id, 'offlane_radiant-x-carry_dire' AS name, 'offlane_radiant' AS left_column, 'carry_dire' AS right_column, offlane_radiant * carry_dire AS product FROM w
UNION ALL
SELECT match_id, 'offlane_radiant-x-hard_support_dire' AS name, 'offlane_radiant' AS left_column, 'hard_support_dire' AS right_column, offlane_radiant * hard_support_dire AS product FROM w
UNION ALL
SELECT match_id, 'offlane_radiant-x-farm_support_dire' AS name, 'offlane_radiant' AS left_column, 'farm_support_dire' AS right_column, offlane_radiant * farm_support_dire AS product FROM w
UNION ALL
SELECT match_id, 'offlane_radiant-x-offlane_dire' AS name, 'offlane_radiant' AS left_column, 'offlane_dire' AS right_column, offlane_radiant * offlane_dire AS product FROM w
UNION ALL
SELECT match_id, 'offlane_radiant-x-mid_dire' AS name, 'offlane_radiant' AS left_column, 'mid_dire' AS right_column, offlane_radiant * mid_dire AS product FROM w
UNION ALL
SELECT match_id, 'mid_radiant-x-carry_dire' AS name, 'mid_radiant' AS left_column, 'carry_dire' AS right_column, mid_radiant * carry_dire AS product FROM w
UNION ALL
SELECT match_id, 'mid_radiant-x-hard_support_dire' AS name, 'mid_radiant' AS left_column, 'hard_support_dire' AS right_column, mid_radiant * hard_support_dire AS product FROM w
UNION ALL
SELECT match_id, 'mid_radiant-x-farm_support_dire' AS name, 'mid_radiant' AS left_column, 'farm_support_dire' AS right_column, mid_radiant * farm_support_dire AS product FROM w
UNION ALL
SELECT match_id, 'mid_radiant-x-offlane_dire' AS name, 'mid_radiant' AS left_column, 'offlane_dire' AS right_column, mid_radiant * offlane_dire AS product FROM w
UNION ALL
SELECT match_id, 'mid_radiant-x-mid_dire' AS name, 'mid_radiant' AS left_column, 'mid_dire' AS right_column, mid_radiant * mid_dire AS product FROM w
UNION ALL
SELECT match_id, 'carry_dire-x-hard_support_dire' AS name, 'carry_dire' AS left_column, 'hard_support_dire' AS right_column, carry_dire * hard_support_dire AS product FROM w
UNION ALL
SELECT match_id, 'carry_dire-x-farm_support_dire' AS name, 'carry_dire' AS left_column, 'farm_support_dire' AS right_column, carry_dire * farm_support_dire AS product FROM w
UNION ALL
SELECT match_id, 'carry_dire-x-offlane_dire' AS name, 'carry_dire' AS left_column, 'offlane_dire' AS right_column, carry_dire * offlane_dire AS product FROM w
UNION ALL
SELECT match_id, 'carry_dire-x-mid_dire' AS name, 'carry_dire' AS left_column, 'mid_dire' AS right_column, carry_dire * mid_dire AS product FROM w
UNION ALL
SELECT match_id, 'hard_support_dire-x-farm_support_dire' AS name, 'hard_support_dire' AS left_column, 'farm_support_dire' AS right_column, hard_support_dire * farm_support_dire AS product FROM w
UNION ALL
SELECT match_id, 'hard_support_dire-x-offlane_dire' AS name, 'hard_support_dire' AS left_column, 'offlane_dire' AS right_column, hard_support_dire * offlane_dire AS product FROM w
UNION ALL
SELECT match_id, 'hard_support_dire-x-mid_dire' AS name, 'hard_support_dire' AS left_column, 'mid_dire' AS right_column, hard_support_dire * mid_dire AS product FROM w
UNION ALL
SELECT match_id, 'farm_support_dire-x-offlane_dire' AS name, 'farm_support_dire' AS left_column, 'offlane_dire' AS right_column, farm_support_dire * offlane_dire AS product FROM w
UNION ALL
SELECT match_id, 'farm_support_dire-x-mid_dire' AS name, 'farm_support_dire' AS left_column, 'mid_dire' AS right_column, farm_support_dire * mid_dire AS product FROM w
UNION ALL
SELECT match_id, 'offlane_dire-x-mid_dire' AS name, 'offlane_dire' AS left_column, 'mid_dire' AS right_column, offlane_dire * mid_dire AS product FROM w
