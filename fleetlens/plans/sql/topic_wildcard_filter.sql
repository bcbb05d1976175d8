SELECT msg_id, topic, payload, ts FROM mqtt_log
WHERE topic = 'lab7/sensors' OR starts_with(topic, 'lab7/sensors/')
