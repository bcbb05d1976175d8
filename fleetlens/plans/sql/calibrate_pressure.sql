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
)
SELECT * FROM pressure
