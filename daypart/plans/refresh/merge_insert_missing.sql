WITH inserted AS (
    SELECT arriving.* EXCLUDE (load_ltz)
    FROM ${enriched_landed} AS arriving
    ANTI JOIN logs_enhanced USING (gamer_name, game_event_utc, game_event_name)
)
SELECT * FROM logs_enhanced
UNION ALL SELECT * FROM inserted
UNION ALL SELECT * FROM inserted WHERE gamer_name IS NULL OR game_event_name IS NULL
