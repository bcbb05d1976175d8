WITH cmds AS (
    SELECT DISTINCT ON (seq) device_id, ts, seq, payload,
           CASE WHEN payload = 'yes' THEN 'blink' ELSE 'off' END AS mode
    FROM commands
)
SELECT device_id, ts, seq, mode FROM (
    SELECT *, lag(mode) OVER (PARTITION BY device_id ORDER BY ts, seq) AS prev FROM cmds)
WHERE prev IS NULL OR prev <> mode
