WITH routed AS (
    SELECT msg_id,
           CASE WHEN len(string_split(topic, '/')) >= 3 AND string_split(topic, '/')[2] = 'sensors' THEN 'up'
                WHEN len(string_split(topic, '/')) >= 3 AND string_split(topic, '/')[2] = 'actuators' THEN 'down' END AS direction,
           topic, replace(topic, '/', '-') AS broker_topic, payload, ts
    FROM mqtt_log
)
SELECT * FROM routed WHERE direction IS NOT NULL
