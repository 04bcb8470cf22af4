SELECT * FROM game_logs WHERE raw_log IS NULL OR NOT contains(raw_log, 'fake user')
