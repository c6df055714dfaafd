SELECT match_id,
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
FROM player_time WHERE times <= 600 GROUP BY match_id
