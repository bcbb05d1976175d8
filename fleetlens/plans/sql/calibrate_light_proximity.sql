WITH fr AS (SELECT DISTINCT ON (seq) * FROM frames),
parts AS (
    SELECT seq, device_id, ts, octet_length(light_prox) = 6 AS ok,
           CASE WHEN octet_length(light_prox) = 6 THEN ('0x' || substr(hex(light_prox), 3, 2) || substr(hex(light_prox), 1, 2))::BIGINT END AS ps,
           CASE WHEN octet_length(light_prox) = 6 THEN ('0x' || substr(hex(light_prox), 7, 2) || substr(hex(light_prox), 5, 2))::BIGINT END AS ch0,
           CASE WHEN octet_length(light_prox) = 6 THEN ('0x' || substr(hex(light_prox), 11, 2) || substr(hex(light_prox), 9, 2))::BIGINT END AS ch1
    FROM fr
)
SELECT seq, device_id, ts, ps & 4095 AS proximity,
       CASE WHEN ok THEN round((CASE WHEN ch0 = 0 THEN 0
                 WHEN ch1::DOUBLE / ch0 < 0.45 THEN 1.7743 * ch0
                 WHEN ch1::DOUBLE / ch0 < 0.64 THEN 4.2785 * ch0 - 1.9548 * ch1
                 WHEN ch1::DOUBLE / ch0 < 0.85 THEN 0.5926 * ch0 + 0.1185 * ch1
                 ELSE 0 END) / 2.3, 2) END AS lux
FROM parts
