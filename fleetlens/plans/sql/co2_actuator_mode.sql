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
flags AS (
    SELECT topic, "partition", "offset", device_id, ts, value,
           CASE WHEN value > 700 THEN 'yes' ELSE 'no' END AS flag
    FROM readings WHERE sensor = 'SCD41' AND metric = 'co2'
),
changes AS (
    SELECT * FROM (
        SELECT *, lag(flag) OVER (PARTITION BY device_id ORDER BY ts, topic, "partition", "offset") AS prev
        FROM flags)
    WHERE prev IS NULL OR prev <> flag
)
SELECT device_id, arg_max(ts, (ts, topic, "partition", "offset")) AS ts,
       arg_max(flag, (ts, topic, "partition", "offset")) AS flag,
       CASE WHEN arg_max(flag, (ts, topic, "partition", "offset")) = 'yes' THEN 'blink' ELSE 'off' END AS mode
FROM changes GROUP BY device_id
