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
grouped AS (
    SELECT topic, "partition", "offset", device_id, sensor, metric, ts, value, list(value) OVER near AS around
    FROM readings WHERE metric <> 'proximity'
    WINDOW near AS (PARTITION BY device_id, sensor, metric ORDER BY ts
                    RANGE BETWEEN INTERVAL 150 SECONDS PRECEDING AND INTERVAL 150 SECONDS FOLLOWING)
),
centred AS (SELECT *, list_median(around) AS median FROM grouped),
measured AS (SELECT *, list_median(list_transform(around, lambda v: abs(v - median))) AS spread FROM centred)
SELECT * EXCLUDE (around) FROM measured
WHERE len(around) >= 5 AND abs(value - median) > 8 * spread
