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
arrived AS (
    SELECT *, epoch_us(max(ts) OVER (PARTITION BY topic, "partition" ORDER BY "offset"
                                     ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)) AS reached
    FROM readings
),
placed AS (
    SELECT sensor, metric, value, reached,
           unnest(range(30000000 * (epoch_us(ts) // 30000000 - CASE WHEN epoch_us(ts) % 30000000 < 0 THEN 1 ELSE 0 END) + 30000000,
                        30000000 * (epoch_us(ts) // 30000000 - CASE WHEN epoch_us(ts) % 30000000 < 0 THEN 1 ELSE 0 END) + 300000001, 30000000)) AS w
    FROM arrived
),
marked AS (
    SELECT *, coalesce(reached >= w, false) AS late FROM placed
)
SELECT sensor, metric, make_timestamp(w) AS window_end, 'first' AS kind, count(*) AS n,
       CAST(sum(CAST(value AS DECIMAL(38, 10))) AS DOUBLE) / count(*) AS avg, min(value) AS min, max(value) AS max
FROM marked WHERE NOT late GROUP BY sensor, metric, w
UNION ALL
SELECT sensor, metric, make_timestamp(w), 'correction', count(*),
       CAST(sum(CAST(value AS DECIMAL(38, 10))) AS DOUBLE) / count(*), min(value), max(value)
FROM marked GROUP BY sensor, metric, w HAVING bool_or(late)
