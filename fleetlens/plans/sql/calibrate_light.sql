WITH fr AS (SELECT DISTINCT ON (seq) * FROM frames)
SELECT seq, device_id, ts,
       CASE WHEN octet_length(light) = 2 THEN ('0x' || substr(hex(light), 1, 4))::BIGINT / 1.2 END AS lux
FROM fr
