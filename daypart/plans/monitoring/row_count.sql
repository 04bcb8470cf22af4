SELECT (SELECT count(*) FROM game_logs) AS raw_rows,
       (SELECT count(*) FROM landed_logs) AS landed_rows,
       (SELECT count(*) FROM logs_enhanced) AS enhanced_rows
