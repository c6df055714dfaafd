SELECT DISTINCT * FROM player_time WHERE times <= 600
