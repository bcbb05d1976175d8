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
spans AS (
    SELECT device_id, value, ts AS start,
           least(coalesce(lead(ts) OVER (PARTITION BY device_id ORDER BY ts, topic, "partition", "offset"),
                          ts + INTERVAL 300 SECONDS), ts + INTERVAL 300 SECONDS) AS stop
    FROM readings WHERE sensor = 'SCD41' AND metric = 'co2'
),
cut AS (
    SELECT device_id, value, value > 700 AS above, day::DATE AS day,
           epoch_ms(greatest(start, day)) AS start, epoch_ms(least(stop, day + INTERVAL 1 DAY)) AS stop
    FROM (SELECT *, unnest([date_trunc('day', start), date_trunc('day', start) + INTERVAL 1 DAY]) AS day
          FROM spans WHERE stop > start)
    WHERE stop > day
),
begun AS (
    SELECT *, coalesce(start > lag(stop) OVER (PARTITION BY device_id, day ORDER BY start), true) AS begins
    FROM cut WHERE above
),
numbered AS (
    SELECT *, count(*) FILTER (begins) OVER (PARTITION BY device_id, day ORDER BY start) AS stretch FROM begun
),
longest AS (
    SELECT device_id, day, max(length) AS length
    FROM (SELECT device_id, day, sum(stop - start) AS length FROM numbered GROUP BY device_id, day, stretch)
    GROUP BY device_id, day
),
days AS (
    SELECT device_id, day, sum(stop - start) AS covered, coalesce(sum(stop - start) FILTER (above), 0) AS above,
           sum(value * (stop - start)) / sum(stop - start) AS mean_co2
    FROM cut GROUP BY device_id, day
)
SELECT device_id, day, covered / 1000 AS covered_s, above / 1000 AS above_s,
       coalesce(length, 0) / 1000 AS longest_above_s, mean_co2
FROM days LEFT JOIN longest USING (device_id, day)
