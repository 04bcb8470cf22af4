SELECT * FROM ${enriched_raw}
