WITH recs AS (
    SELECT DISTINCT ON (topic, "partition", "offset") topic, "timestamp", value, "partition", "offset"
    FROM messages
)
SELECT * FROM recs
WHERE regexp_full_match(topic, 'lab7-sensors-[^-]+-.*') AND NOT regexp_full_match(topic, 'lab7-sensors-[^-]+-analytics-.*')
