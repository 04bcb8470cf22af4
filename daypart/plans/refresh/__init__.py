"""Building, refreshing and repairing the stored enriched table."""
