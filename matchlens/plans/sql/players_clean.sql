-- Distinct player rows with missing statistics as zero.
SELECT DISTINCT match_id, account_id, hero_id, player_slot,
  coalesce(gold, 0) AS gold,
  coalesce(gold_spent, 0) AS gold_spent,
  coalesce(gold_per_min, 0) AS gold_per_min,
  coalesce(xp_per_min, 0) AS xp_per_min,
  coalesce(kills, 0) AS kills,
  coalesce(deaths, 0) AS deaths,
  coalesce(assists, 0) AS assists,
  coalesce(denies, 0) AS denies,
  coalesce(last_hits, 0) AS last_hits,
  coalesce(stuns, 0.0) AS stuns,
  coalesce(hero_damage, 0) AS hero_damage,
  coalesce(hero_healing, 0) AS hero_healing,
  coalesce(tower_damage, 0) AS tower_damage,
  coalesce(level, 0) AS level,
  coalesce(leaver_status, 0) AS leaver_status,
  coalesce(xp_hero, 0) AS xp_hero,
  coalesce(xp_creep, 0) AS xp_creep,
  coalesce(gold_buyback, 0) AS gold_buyback
FROM players
