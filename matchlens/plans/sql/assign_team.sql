SELECT DISTINCT match_id, player_slot, account_id, hero_id, player_slot < 50 AS radiant_player
FROM players
