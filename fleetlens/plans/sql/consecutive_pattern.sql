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
ordered AS (
    SELECT *, lead(metric) OVER w AS next_metric, lead(value) OVER w AS next_value, lead(ts) OVER w AS next_ts
    FROM readings
    WINDOW w AS (PARTITION BY device_id ORDER BY ts, topic, "partition", "offset")
),
matches AS (
    SELECT device_id, topic AS first_topic, "partition" AS first_partition, "offset" AS first_offset,
           ts AS first_ts, next_ts AS second_ts, value AS first_value, next_value AS second_value
    FROM ordered
    WHERE metric = 'proximity' AND value > 5 AND next_metric = 'proximity' AND next_value > 5
      AND epoch_us(next_ts) - epoch_us(ts) < 10000000
)
SELECT * FROM matches
