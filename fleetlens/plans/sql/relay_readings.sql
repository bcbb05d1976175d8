WITH routed AS (
    SELECT msg_id,
           CASE WHEN len(string_split(topic, '/')) >= 3 AND string_split(topic, '/')[2] = 'sensors' THEN 'up'
                WHEN len(string_split(topic, '/')) >= 3 AND string_split(topic, '/')[2] = 'actuators' THEN 'down' END AS direction,
           topic, replace(topic, '/', '-') AS broker_topic, payload, ts
    FROM mqtt_log
),
up AS (
    SELECT msg_id, string_split(broker_topic, '-') AS tok, ts, trim(TRY(decode(payload)), chr(32) || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS txt
    FROM routed WHERE direction = 'up'
)
SELECT msg_id, tok[1] AS namespace, tok[3] AS device_id, upper(tok[4]) AS sensor, tok[5] AS metric, ts,
       TRY_CAST(txt AS DOUBLE) AS value
FROM up
WHERE len(tok) >= 5 AND tok[2] = 'sensors' AND upper(tok[4]) IN ('BH1750', 'RPR0521RS', 'DPS310', 'SCD41')
  AND regexp_full_match(txt, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(txt AS DOUBLE))
