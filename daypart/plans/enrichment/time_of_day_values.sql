WITH labels(tod_name, first_hour, last_hour) AS (
    VALUES ('Late at night', 0, 2), ('Toward morning', 3, 5), ('Early morning', 6, 8), ('Mid-morning', 9, 10),
           ('Late morning', 11, 12), ('Early afternoon', 13, 14), ('Mid-afternoon', 15, 16),
           ('Late afternoon', 17, 18), ('Early evening', 19, 20), ('Late evening', 21, 23)
)
SELECT tod_name, array_to_string(generate_series(last_hour, first_hour, -1), ',') AS hours,
       (SELECT count(*) FROM logs_enhanced WHERE hour(game_event_ltz) BETWEEN first_hour AND last_hour)
           AS events
FROM labels
