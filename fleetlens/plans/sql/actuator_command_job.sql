WITH cmds AS (
    SELECT DISTINCT ON (seq) device_id, ts, seq, payload,
           CASE WHEN payload = 'yes' THEN 'blink' ELSE 'off' END AS mode
    FROM commands
)
SELECT device_id, arg_max(ts, (ts, seq)) AS ts, arg_max(seq, (ts, seq)) AS seq,
       arg_max(payload, (ts, seq)) AS payload, arg_max(mode, (ts, seq)) AS mode
FROM cmds GROUP BY device_id
