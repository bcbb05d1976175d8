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
)
SELECT * FROM coefs
