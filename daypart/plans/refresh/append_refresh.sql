SELECT * FROM logs_enhanced UNION ALL SELECT * FROM ${enriched_raw}
