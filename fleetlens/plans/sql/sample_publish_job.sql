WITH s AS (SELECT DISTINCT ON (seq) * FROM samples WHERE ready),
long AS (
    SELECT seq, device_id, ts, sensor, metric, v FROM s,
    (VALUES ('bh_lux', 'BH1750', 'illumination'), ('rpr_lux', 'RPR0521RS', 'illumination'),
            ('proximity', 'RPR0521RS', 'proximity'), ('dps_temp', 'DPS310', 'temperature'),
            ('pressure', 'DPS310', 'air_pressure'), ('co2', 'SCD41', 'co2'),
            ('scd_temp', 'SCD41', 'temperature'), ('humidity', 'SCD41', 'humidity')) AS m(col, sensor, metric),
    LATERAL (SELECT CASE m.col WHEN 'bh_lux' THEN s.bh_lux WHEN 'rpr_lux' THEN s.rpr_lux
                    WHEN 'proximity' THEN s.proximity WHEN 'dps_temp' THEN s.dps_temp
                    WHEN 'pressure' THEN s.pressure WHEN 'co2' THEN s.co2
                    WHEN 'scd_temp' THEN s.scd_temp ELSE s.humidity END AS v)
    WHERE v IS NOT NULL AND NOT isnan(v)
)
SELECT seq, 'lab7/sensors/' || device_id || '/' || sensor || '/' || metric AS topic, device_id, ts,
       CASE WHEN metric IN ('proximity', 'co2') THEN trunc(v)::BIGINT::VARCHAR
            ELSE regexp_replace(round(v::VARCHAR::DECIMAL(38,17), 2)::DECIMAL(38,2)::VARCHAR, '(\.[0-9])0$', '\1') END AS payload
FROM long
