WITH cal AS (
    SELECT DISTINCT ON (device_id, ts) device_id, ts, hex(coef) AS h, osr_p, osr_t
    FROM calibrations WHERE octet_length(coef) = 18
),
coefs AS (
    SELECT device_id, ts,
           (CASE WHEN (('0x' || substr(h, 1, 6))::BIGINT >> 12) >= 2048 THEN (('0x' || substr(h, 1, 6))::BIGINT >> 12) - 4096 ELSE (('0x' || substr(h, 1, 6))::BIGINT >> 12) END) AS c0,
           (CASE WHEN (('0x' || substr(h, 1, 6))::BIGINT & 4095) >= 2048 THEN (('0x' || substr(h, 1, 6))::BIGINT & 4095) - 4096 ELSE (('0x' || substr(h, 1, 6))::BIGINT & 4095) END) AS c1,
           (CASE WHEN (('0x' || substr(h, 7, 10))::BIGINT >> 20) >= 524288 THEN (('0x' || substr(h, 7, 10))::BIGINT >> 20) - 1048576 ELSE (('0x' || substr(h, 7, 10))::BIGINT >> 20) END) AS c00,
           (CASE WHEN (('0x' || substr(h, 7, 10))::BIGINT & 1048575) >= 524288 THEN (('0x' || substr(h, 7, 10))::BIGINT & 1048575) - 1048576 ELSE (('0x' || substr(h, 7, 10))::BIGINT & 1048575) END) AS c10,
           (CASE WHEN (('0x' || substr(h, 17, 4))::BIGINT) >= 32768 THEN (('0x' || substr(h, 17, 4))::BIGINT) - 65536 ELSE (('0x' || substr(h, 17, 4))::BIGINT) END) AS c01,
           (CASE WHEN (('0x' || substr(h, 21, 4))::BIGINT) >= 32768 THEN (('0x' || substr(h, 21, 4))::BIGINT) - 65536 ELSE (('0x' || substr(h, 21, 4))::BIGINT) END) AS c11,
           (CASE WHEN (('0x' || substr(h, 25, 4))::BIGINT) >= 32768 THEN (('0x' || substr(h, 25, 4))::BIGINT) - 65536 ELSE (('0x' || substr(h, 25, 4))::BIGINT) END) AS c20,
           (CASE WHEN (('0x' || substr(h, 29, 4))::BIGINT) >= 32768 THEN (('0x' || substr(h, 29, 4))::BIGINT) - 65536 ELSE (('0x' || substr(h, 29, 4))::BIGINT) END) AS c21,
           (CASE WHEN (('0x' || substr(h, 33, 4))::BIGINT) >= 32768 THEN (('0x' || substr(h, 33, 4))::BIGINT) - 65536 ELSE (('0x' || substr(h, 33, 4))::BIGINT) END) AS c30,
           osr_p, osr_t
    FROM cal
),
fr AS (SELECT DISTINCT ON (seq) * FROM frames),
pick AS (
    SELECT f.seq, f.device_id, f.ts, f.prs, f.tmp,
           (SELECT c FROM coefs c WHERE c.device_id = f.device_id
             ORDER BY (c.ts <= f.ts) DESC, CASE WHEN c.ts <= f.ts THEN -epoch_us(c.ts) ELSE epoch_us(c.ts) END LIMIT 1) AS c
    FROM fr f
),
raw AS (
    SELECT seq, device_id, ts, c,
           CASE WHEN octet_length(prs) = 3 THEN (CASE WHEN (('0x' || substr(hex(prs), 1, 6))::BIGINT) >= 8388608 THEN (('0x' || substr(hex(prs), 1, 6))::BIGINT) - 16777216 ELSE (('0x' || substr(hex(prs), 1, 6))::BIGINT) END) END AS p_raw,
           CASE WHEN octet_length(tmp) = 3 THEN (CASE WHEN (('0x' || substr(hex(tmp), 1, 6))::BIGINT) >= 8388608 THEN (('0x' || substr(hex(tmp), 1, 6))::BIGINT) - 16777216 ELSE (('0x' || substr(hex(tmp), 1, 6))::BIGINT) END) END AS t_raw
    FROM pick
),
scaled AS (
    SELECT seq, device_id, ts, c,
           p_raw / [524288, 1572864, 3670016, 7864320, 253952, 516096, 1040384, 2088960][(c.osr_p % 8) + 1] AS p,
           t_raw / [524288, 1572864, 3670016, 7864320, 524288, 1572864, 3670016, 7864320][(c.osr_t % 8) + 1] AS t
    FROM raw
),
pressure AS (
    SELECT seq, device_id, ts,
           CASE WHEN c IS NOT NULL AND t IS NOT NULL AND p IS NOT NULL THEN
             c.c00 + p * (c.c10 + p * (c.c20 + p * c.c30)) + t * c.c01 + t * p * (c.c11 + p * c.c21) END AS pressure_pa,
           CASE WHEN c IS NOT NULL AND t IS NOT NULL THEN c.c0 / 2 + c.c1 * t END AS temperature_c
    FROM scaled
),
gated AS (SELECT * FROM fr WHERE len(list_filter(polls[1:10], lambda p: octet_length(p) >= 2 AND (('0x' || substr(hex(p), 3, 2))::INTEGER & 7) > 0)) > 0),
wide AS (
    SELECT g.seq, g.device_id, g.ts,
           CASE WHEN octet_length(g.light) = 2 THEN round(('0x' || substr(hex(g.light), 1, 4))::BIGINT / 1.2, 2) END AS bh_lux,
           CASE WHEN octet_length(g.light_prox) = 6 THEN (('0x' || substr(hex(g.light_prox), 3, 2) || substr(hex(g.light_prox), 1, 2))::BIGINT) & 4095 END AS proximity,
           CASE WHEN octet_length(g.light_prox) = 6 THEN ('0x' || substr(hex(g.light_prox), 7, 2) || substr(hex(g.light_prox), 5, 2))::BIGINT END AS ch0,
           CASE WHEN octet_length(g.light_prox) = 6 THEN ('0x' || substr(hex(g.light_prox), 11, 2) || substr(hex(g.light_prox), 9, 2))::BIGINT END AS ch1,
           round(p.temperature_c, 2) AS dps_temp, round(p.pressure_pa, 2) AS pressure,
           CASE WHEN octet_length(g.air) = 9 THEN ('0x' || substr(hex(g.air), 1, 4))::BIGINT END AS co2,
           CASE WHEN octet_length(g.air) = 9 THEN round(-45 + 175 * ('0x' || substr(hex(g.air), 7, 4))::BIGINT / 65536.0, 2) END AS scd_temp,
           CASE WHEN octet_length(g.air) = 9 THEN round(100 * ('0x' || substr(hex(g.air), 13, 4))::BIGINT / 65536.0, 2) END AS humidity
    FROM gated g JOIN pressure p USING (seq)
),
wide2 AS (
    SELECT *, CASE WHEN ch0 IS NOT NULL THEN round((CASE WHEN ch0 = 0 THEN 0
                 WHEN ch1::DOUBLE / ch0 < 0.45 THEN 1.7743 * ch0
                 WHEN ch1::DOUBLE / ch0 < 0.64 THEN 4.2785 * ch0 - 1.9548 * ch1
                 WHEN ch1::DOUBLE / ch0 < 0.85 THEN 0.5926 * ch0 + 0.1185 * ch1
                 ELSE 0 END) / 2.3, 2) END AS rpr_lux
    FROM wide
),
frame_readings AS (
    SELECT seq, device_id, ts, sensor, metric, v AS value FROM wide2,
    (VALUES ('bh_lux', 'BH1750', 'illumination'), ('rpr_lux', 'RPR0521RS', 'illumination'),
            ('proximity', 'RPR0521RS', 'proximity'), ('dps_temp', 'DPS310', 'temperature'),
            ('pressure', 'DPS310', 'air_pressure'), ('co2', 'SCD41', 'co2'),
            ('scd_temp', 'SCD41', 'temperature'), ('humidity', 'SCD41', 'humidity')) AS m(col, sensor, metric),
    LATERAL (SELECT CASE m.col WHEN 'bh_lux' THEN wide2.bh_lux WHEN 'rpr_lux' THEN wide2.rpr_lux
                    WHEN 'proximity' THEN wide2.proximity WHEN 'dps_temp' THEN wide2.dps_temp
                    WHEN 'pressure' THEN wide2.pressure WHEN 'co2' THEN wide2.co2
                    WHEN 'scd_temp' THEN wide2.scd_temp ELSE wide2.humidity END::DOUBLE AS v)
    WHERE v IS NOT NULL AND NOT isnan(v)
)
SELECT sensor, metric, make_timestamp(b + g.k * 30000000) AS window_end, count(*)::BIGINT AS n,
       sum(value::VARCHAR::DECIMAL(30,10)) / count(*) AS avg, (CASE WHEN min(value) = 0 THEN (CASE WHEN bool_or(value = 0 AND signbit(value)) THEN -abs(min(value)) ELSE abs(min(value)) END) ELSE min(value) END) AS min, (CASE WHEN max(value) = 0 THEN (CASE WHEN bool_or(value = 0 AND NOT signbit(value)) THEN abs(max(value)) ELSE -abs(max(value)) END) ELSE max(value) END) AS max
FROM (SELECT sensor, metric, value, (epoch_us(ts) - (((epoch_us(ts)) % 30000000) + 30000000) % 30000000) AS b FROM frame_readings) r,
     generate_series(1, 10) AS g(k)
GROUP BY sensor, metric, b + g.k * 30000000
