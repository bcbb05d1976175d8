WITH dl AS (
    SELECT DISTINCT ON (source, line_no) line, source, line_no FROM lines
),
sp AS (
    SELECT source, line_no, string_split(line, ',') AS parts FROM dl
),
fields AS (
    SELECT source, line_no, len(parts) >= 3 AS has_fields,
           parts[1] AS topic,
           trim(parts[2], chr(32) || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS t_txt,
           trim(array_to_string(parts[3:], ','), chr(32) || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS v_txt
    FROM sp
),
checked AS (
    SELECT source, line_no, topic, string_split(topic, '-') AS tok,
           CASE WHEN regexp_full_match(t_txt, '-?[0-9]+') THEN TRY_CAST(t_txt AS BIGINT) END AS ms,
           CASE WHEN regexp_full_match(v_txt, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(v_txt AS DOUBLE))
                THEN TRY_CAST(v_txt AS DOUBLE) END AS num,
           has_fields
    FROM fields
),
classified AS (
    SELECT source, line_no, tok, num,
           CASE WHEN abs(ms) <= 9223372036854775 THEN ms END AS ms,
           CASE WHEN NOT has_fields THEN 'fields'
                WHEN ms IS NULL OR abs(ms) > 9223372036854775 THEN 'time'
                WHEN num IS NULL THEN 'value'
                WHEN len(tok) < 5 THEN 'topic' END AS error
    FROM checked
),
lenient AS (
    SELECT source, line_no,
           CASE WHEN error IS NULL THEN tok[3] END AS device_id,
           CASE WHEN error IS NULL THEN tok[4] END AS sensor,
           CASE WHEN error IS NULL THEN tok[5] END AS metric,
           CASE WHEN error IS NULL THEN epoch_ms(ms) END AS ts,
           CASE WHEN error IS NULL THEN num END AS value,
           error
    FROM classified
),
line_readings AS (
    SELECT source, line_no, device_id, sensor, metric, ts, value FROM lenient WHERE error IS NULL
)
SELECT source, line_no, epoch_ms(ms) AS ts FROM classified WHERE error IS NULL OR error NOT IN ('fields', 'time')
