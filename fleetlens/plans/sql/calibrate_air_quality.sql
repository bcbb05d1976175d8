WITH fr AS (SELECT DISTINCT ON (seq) * FROM frames)
SELECT seq, device_id, ts, octet_length(air) = 9 AS valid,
       CASE WHEN octet_length(air) = 9 THEN ('0x' || substr(hex(air), 1, 4))::BIGINT END AS co2,
       CASE WHEN octet_length(air) = 9 THEN round(-45 + 175 * ('0x' || substr(hex(air), 7, 4))::BIGINT / 65536.0, 2) END AS temperature,
       CASE WHEN octet_length(air) = 9 THEN round(100 * ('0x' || substr(hex(air), 13, 4))::BIGINT / 65536.0, 2) END AS humidity
FROM fr WHERE air IS NOT NULL
