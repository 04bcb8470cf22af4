"""Enrich events with location, local time, weekday and time of day."""
