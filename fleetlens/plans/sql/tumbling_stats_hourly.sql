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
)
SELECT device_id, sensor, metric, make_timestamp(b) AS window_start, count(*)::BIGINT AS n,
       sum(value::VARCHAR::DECIMAL(30,10)) / count(*) AS avg, (CASE WHEN min(value) = 0 THEN (CASE WHEN bool_or(value = 0 AND signbit(value)) THEN -abs(min(value)) ELSE abs(min(value)) END) ELSE min(value) END) AS min, (CASE WHEN max(value) = 0 THEN (CASE WHEN bool_or(value = 0 AND NOT signbit(value)) THEN abs(max(value)) ELSE -abs(max(value)) END) ELSE max(value) END) AS max
FROM (SELECT device_id, sensor, metric, value, (epoch_us(ts) - (((epoch_us(ts)) % 3600000000) + 3600000000) % 3600000000) AS b FROM readings) r
GROUP BY device_id, sensor, metric, b
