SELECT DISTINCT match_id, times, gold_t_0, gold_t_1, gold_t_2, gold_t_3, gold_t_4,
       gold_t_128, gold_t_129, gold_t_130, gold_t_131, gold_t_132
FROM (SELECT DISTINCT * FROM player_time)
