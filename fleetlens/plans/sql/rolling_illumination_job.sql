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
light AS (
    SELECT *, row_number() OVER (PARTITION BY device_id ORDER BY ts, topic, "partition", "offset") AS rn,
           count(*) OVER w AS n,
           sum(value::VARCHAR::DECIMAL(30,10)) OVER w / count(*) OVER w AS mean,
           ((CASE WHEN ((sum(value::VARCHAR::DECIMAL(30,10)) OVER w) * 10000000000)::HUGEINT < 0 THEN '-' ELSE '' END) || (((2 * abs(((sum(value::VARCHAR::DECIMAL(30,10)) OVER w) * 10000000000)::HUGEINT) + (count(*) OVER w) * 100000000) // (2 * (count(*) OVER w) * 100000000)) // 100)::VARCHAR || '.' || lpad((((2 * abs(((sum(value::VARCHAR::DECIMAL(30,10)) OVER w) * 10000000000)::HUGEINT) + (count(*) OVER w) * 100000000) // (2 * (count(*) OVER w) * 100000000)) % 100)::VARCHAR, 2, '0')) AS mean_txt
    FROM readings
    WHERE sensor = 'BH1750' AND metric = 'illumination'
    WINDOW w AS (PARTITION BY device_id ORDER BY ts RANGE BETWEEN INTERVAL 300 SECONDS PRECEDING AND CURRENT ROW)
),
nxt AS (
    SELECT a.device_id, a.rn, min(b.rn) AS next_rn
    FROM light a JOIN light b ON a.device_id = b.device_id
     AND epoch_us(b.ts) > epoch_us(a.ts) + 30000000
    GROUP BY a.device_id, a.rn
),
chain AS (
    SELECT * FROM (
    WITH RECURSIVE walk(device_id, rn) AS (
        SELECT device_id, rn FROM light WHERE rn = 1
        UNION ALL
        SELECT n.device_id, n.next_rn FROM walk w JOIN nxt n ON n.device_id = w.device_id AND n.rn = w.rn
    )
    SELECT * FROM walk)
)
SELECT string_split(l.topic, '-')[1] || '-sensors-' || l.device_id || '-BH1750_avg-illumination' AS topic, l.device_id, l.ts, encode(l.mean_txt) AS payload, l.topic AS source_topic, l."partition" AS source_partition, l."offset" AS source_offset
FROM chain c JOIN light l ON l.device_id = c.device_id AND l.rn = c.rn
WHERE c.rn > 1
