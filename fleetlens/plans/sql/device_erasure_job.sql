-- Bytes of binary columns that aren't valid UTF-8 are shown as \xNN and taken for blanks.
WITH texts AS (
    SELECT 'messages' AS table_name, concat_ws(' ', topic, coalesce(TRY(decode(value)), regexp_replace(value::VARCHAR, '\\x..', ' ', 'g'))) AS txt FROM messages
    UNION ALL
    SELECT 'lines' AS table_name, concat_ws(' ', line) AS txt FROM lines
    UNION ALL
    SELECT 'mqtt_log' AS table_name, concat_ws(' ', topic, coalesce(TRY(decode(payload)), regexp_replace(payload::VARCHAR, '\\x..', ' ', 'g'))) AS txt FROM mqtt_log
    UNION ALL
    SELECT 'samples' AS table_name, concat_ws(' ', device_id) AS txt FROM samples
    UNION ALL
    SELECT 'frames' AS table_name, concat_ws(' ', device_id) AS txt FROM frames
    UNION ALL
    SELECT 'calibrations' AS table_name, concat_ws(' ', device_id) AS txt FROM calibrations
    UNION ALL
    SELECT 'commands' AS table_name, concat_ws(' ', device_id) AS txt FROM commands
)
SELECT table_name, count(*) AS rows_before,
       count(*) FILTER (regexp_matches(txt, '(^|[^\p{L}\p{Nd}])d0000000([^\p{L}\p{Nd}]|$)')) AS rows_removed
FROM texts GROUP BY table_name
