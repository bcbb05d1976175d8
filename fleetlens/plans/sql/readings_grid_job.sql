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
series AS (
    SELECT *, CASE sensor || '/' || metric
        WHEN 'BH1750/illumination' THEN 'bh_lux' WHEN 'RPR0521RS/illumination' THEN 'rpr_lux'
        WHEN 'RPR0521RS/proximity' THEN 'proximity' WHEN 'DPS310/temperature' THEN 'dps_temp'
        WHEN 'DPS310/air_pressure' THEN 'pressure' WHEN 'SCD41/co2' THEN 'co2'
        WHEN 'SCD41/temperature' THEN 'scd_temp' WHEN 'SCD41/humidity' THEN 'humidity' END AS name
    FROM readings
),
usable AS (
    SELECT *, date_trunc('minute', ts) + to_minutes(step) AS grid_ts
    FROM series, (SELECT unnest(range(6)) AS step)
    WHERE name IS NOT NULL AND date_trunc('minute', ts) + to_minutes(step) BETWEEN ts AND ts + INTERVAL 300 SECONDS
),
latest AS (
    SELECT * FROM usable
    QUALIFY row_number() OVER (PARTITION BY device_id, name, grid_ts
                               ORDER BY ts DESC, topic DESC, "partition" DESC, "offset" DESC) = 1
)
SELECT device_id, grid_ts AS ts,
       max(value) FILTER (name = 'bh_lux') AS bh_lux, max(value) FILTER (name = 'rpr_lux') AS rpr_lux,
       max(value) FILTER (name = 'proximity') AS proximity, max(value) FILTER (name = 'dps_temp') AS dps_temp,
       max(value) FILTER (name = 'pressure') AS pressure, max(value) FILTER (name = 'co2') AS co2,
       max(value) FILTER (name = 'scd_temp') AS scd_temp, max(value) FILTER (name = 'humidity') AS humidity
FROM latest GROUP BY device_id, grid_ts
