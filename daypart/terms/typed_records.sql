-- Every raw record with its fields and its event time.
SELECT record ->> '$.agent' AS agent,
       record ->> '$.user_event' AS user_event,
       record ->> '$.user_login' AS user_login,
       TRY_CAST(regexp_extract(record ->> '$.datetime_iso8601',
                               '^(\d{4}-\d\d-\d\d[T ]([01]\d|2[0-3]):\d\d:\d\d(\.\d{1,6})?)(Z|[+-]\d\d:\d\d)?$',
                               1) AS TIMESTAMP) AS datetime_iso8601,
       record ->> '$.ip_address' AS ip_address,
       raw_log
FROM (SELECT raw_log, CASE WHEN json_valid(raw_log) THEN raw_log END AS record FROM game_logs)
