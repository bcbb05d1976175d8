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
lateness AS (
    SELECT sensor, metric, greatest(0, coalesce(epoch_us(max(ts) OVER (
               PARTITION BY topic, "partition" ORDER BY "offset" ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
           )) - epoch_us(ts), 0)) AS late_us
    FROM readings
)
SELECT sensor, metric, delay_s::BIGINT AS delay_s, count(*) AS readings,
       count(*) FILTER (late_us > delay_s::BIGINT * 1000000) AS late,
       count(*) FILTER (late_us > delay_s::BIGINT * 1000000) / count(*) AS share
FROM lateness, unnest([0, 10, 30, 60, 300, 3600]) AS d(delay_s)
GROUP BY sensor, metric, delay_s
