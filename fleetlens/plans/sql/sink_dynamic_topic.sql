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
stats AS (
SELECT sensor, metric, make_timestamp(b + g.k * 30000000) AS window_end, count(*)::BIGINT AS n,
       sum(value::VARCHAR::DECIMAL(30,10)) / count(*) AS avg, (CASE WHEN min(value) = 0 THEN (CASE WHEN bool_or(value = 0 AND signbit(value)) THEN -abs(min(value)) ELSE abs(min(value)) END) ELSE min(value) END) AS min, (CASE WHEN max(value) = 0 THEN (CASE WHEN bool_or(value = 0 AND NOT signbit(value)) THEN abs(max(value)) ELSE -abs(max(value)) END) ELSE max(value) END) AS max, ((CASE WHEN ((sum(value::VARCHAR::DECIMAL(30,10))) * 10000000000)::HUGEINT < 0 THEN '-' ELSE '' END) || (((2 * abs(((sum(value::VARCHAR::DECIMAL(30,10))) * 10000000000)::HUGEINT) + (count(*)) * 100000000) // (2 * (count(*)) * 100000000)) // 100)::VARCHAR || '.' || lpad((((2 * abs(((sum(value::VARCHAR::DECIMAL(30,10))) * 10000000000)::HUGEINT) + (count(*)) * 100000000) // (2 * (count(*)) * 100000000)) % 100)::VARCHAR, 2, '0')) AS avg_txt
FROM (SELECT sensor, metric, value, (epoch_us(ts) - (((epoch_us(ts)) % 30000000) + 30000000) % 30000000) AS b FROM readings) r,
     generate_series(1, 10) AS g(k)
GROUP BY sensor, metric, b + g.k * 30000000
),
stacked AS (
    SELECT sensor, metric, window_end, 'avg' AS stat, avg_txt AS v FROM stats
    UNION ALL SELECT sensor, metric, window_end, 'min', (CASE WHEN round((min)::VARCHAR::DECIMAL(38,17), 2) = 0 AND signbit(min) THEN '-0.00' ELSE round((min)::VARCHAR::DECIMAL(38,17), 2)::VARCHAR END) FROM stats
    UNION ALL SELECT sensor, metric, window_end, 'max', (CASE WHEN round((max)::VARCHAR::DECIMAL(38,17), 2) = 0 AND signbit(max) THEN '-0.00' ELSE round((max)::VARCHAR::DECIMAL(38,17), 2)::VARCHAR END) FROM stats
)
SELECT 'lab7-sensors-fleet-analytics-fleet_' || sensor || '_' || stat || '-' || metric || '_new' AS topic,
       window_end, encode(v) AS payload
FROM stacked
