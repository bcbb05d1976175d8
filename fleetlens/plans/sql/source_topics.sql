WITH recs AS (
    SELECT DISTINCT ON (topic, "partition", "offset") topic, "timestamp", value, "partition", "offset"
    FROM messages
)
SELECT * FROM recs
WHERE topic IN ('lab7-sensors-d0000000-BH1750-illumination', 'lab7-sensors-d0000000-Bh1750-illumination',
                'lab7-sensors-d0000000-bh1750-illumination', 'lab7-sensors-d0000000-SCD41-co2',
                'lab7-sensors-d0000000-Scd41-co2', 'lab7-sensors-d0000000-scd41-co2')
