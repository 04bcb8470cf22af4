-- The names of the time zones.
SELECT name FROM pg_timezone_names()
