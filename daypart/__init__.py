"""Load game logs with Spark, enrich events with geolocation and local time, and keep the results up to date."""
