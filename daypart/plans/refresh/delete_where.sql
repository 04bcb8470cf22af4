SELECT * FROM logs_enhanced WHERE gamer_name IS DISTINCT FROM 'fake user'
