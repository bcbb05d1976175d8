WITH recs AS (
    SELECT DISTINCT ON (topic, "partition", "offset") topic, "partition", "offset", "timestamp", value
    FROM messages
),
parsed AS (
    SELECT topic, "partition", "offset", "timestamp" AS ts, string_split(topic, '-') AS tok,
           trim(TRY(decode(value)), chr(32) || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS txt
    FROM recs
),
readings AS (
    SELECT topic, "partition", "offset", tok[1] AS namespace, tok[3] AS device_id,
           upper(tok[4]) AS sensor, tok[5] AS metric, ts, TRY_CAST(txt AS DOUBLE) AS value
    FROM parsed
    WHERE len(tok) >= 5 AND tok[2] = 'sensors'
      AND upper(tok[4]) IN ('BH1750', 'RPR0521RS', 'DPS310', 'SCD41')
      AND regexp_full_match(txt, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
      AND isfinite(TRY_CAST(txt AS DOUBLE))
),
dl AS (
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
    SELECT source, line_no, topic, tok, num,
           CASE WHEN abs(ms) <= 9223372036854775 THEN ms END AS ms,
           CASE WHEN NOT has_fields THEN 'fields'
                WHEN ms IS NULL OR abs(ms) > 9223372036854775 THEN 'time'
                WHEN num IS NULL THEN 'value'
                WHEN len(tok) < 5 THEN 'topic' END AS error
    FROM checked
),
lenient AS (
    SELECT source, line_no, topic, tok,
           CASE WHEN error IS NULL THEN tok[3] END AS device_id,
           CASE WHEN error IS NULL THEN tok[4] END AS sensor,
           CASE WHEN error IS NULL THEN tok[5] END AS metric,
           CASE WHEN error IS NULL THEN epoch_ms(ms) END AS ts,
           CASE WHEN error IS NULL THEN num END AS value,
           error
    FROM classified
),
line_readings AS (
    SELECT device_id, upper(sensor) AS sensor, metric, ts, value FROM lenient
    WHERE error IS NULL AND tok[2] = 'sensors' AND upper(tok[4]) IN ('BH1750', 'RPR0521RS', 'DPS310', 'SCD41')
),
routed AS (
    SELECT msg_id,
           CASE WHEN len(string_split(topic, '/')) >= 3 AND string_split(topic, '/')[2] = 'sensors' THEN 'up'
                WHEN len(string_split(topic, '/')) >= 3 AND string_split(topic, '/')[2] = 'actuators' THEN 'down' END AS direction,
           topic, replace(topic, '/', '-') AS broker_topic, payload, ts
    FROM mqtt_log
),
up AS (
    SELECT msg_id, string_split(broker_topic, '-') AS tok, ts, trim(TRY(decode(payload)), chr(32) || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS txt
    FROM routed WHERE direction = 'up'
),
relay AS (
    SELECT msg_id, tok[1] AS namespace, tok[3] AS device_id, upper(tok[4]) AS sensor, tok[5] AS metric, ts,
       TRY_CAST(txt AS DOUBLE) AS value
FROM up
WHERE len(tok) >= 5 AND tok[2] = 'sensors' AND upper(tok[4]) IN ('BH1750', 'RPR0521RS', 'DPS310', 'SCD41')
  AND regexp_full_match(txt, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(txt AS DOUBLE))
),
seen AS (
    SELECT device_id, sensor, metric, ts, value + 0.0 AS value, 'broker' AS feed FROM readings
    UNION ALL SELECT device_id, sensor, metric, ts, value + 0.0, 'file' FROM line_readings
    UNION ALL SELECT device_id, sensor, metric, ts, value + 0.0, 'relay' FROM relay
)
SELECT device_id, sensor, metric, ts, value, bool_or(feed = 'broker') AS in_broker,
       bool_or(feed = 'file') AS in_file, bool_or(feed = 'relay') AS in_relay
FROM seen GROUP BY ALL
