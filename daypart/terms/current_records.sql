-- The version 2 records of the raw table.
SELECT * EXCLUDE (agent) FROM ${typed_records} WHERE agent IS NULL
