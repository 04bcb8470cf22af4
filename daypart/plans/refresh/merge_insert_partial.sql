SELECT * FROM logs_enhanced
UNION ALL
SELECT arriving.* REPLACE (NULL AS game_event_ltz)
FROM ${enriched_raw} AS arriving
ANTI JOIN logs_enhanced USING (gamer_name, game_event_utc, game_event_name)
