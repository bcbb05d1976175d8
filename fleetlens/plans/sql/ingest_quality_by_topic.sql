WITH recs AS (
    SELECT DISTINCT ON (topic, "partition", "offset") topic, "partition", "offset", "timestamp", value
    FROM messages
),
parsed AS (
    SELECT topic, "timestamp", string_split(topic, '-') AS tok,
           trim(TRY(decode(value)), chr(32) || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS txt
    FROM recs
),
classified AS (
    SELECT topic, (epoch_us("timestamp") - (((epoch_us("timestamp")) % 3600000000) + 3600000000) % 3600000000) AS b,
           CASE WHEN NOT (len(tok) >= 5 AND tok[2] = 'sensors'
                          AND upper(tok[4]) IN ('BH1750', 'RPR0521RS', 'DPS310', 'SCD41')) THEN 'topic'
                WHEN txt IS NULL OR NOT regexp_full_match(txt, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
                     OR NOT isfinite(TRY_CAST(txt AS DOUBLE)) THEN 'value' END AS reason
    FROM parsed
),
totals AS (SELECT topic, b, count(*) AS total FROM classified GROUP BY topic, b)
SELECT c.topic, make_timestamp(c.b) AS window_start, c.reason, count(*)::BIGINT AS quarantined,
       any_value(t.total)::BIGINT AS total, count(*) / any_value(t.total) AS share
FROM classified c JOIN totals t USING (topic, b)
WHERE c.reason IS NOT NULL
GROUP BY c.topic, c.b, c.reason
