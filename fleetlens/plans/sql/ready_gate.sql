WITH fr AS (SELECT DISTINCT ON (seq) * FROM frames)
SELECT seq, device_id, ts FROM fr
WHERE len(list_filter(polls[1:10], lambda p: octet_length(p) >= 2 AND (('0x' || substr(hex(p), 3, 2))::INTEGER & 7) > 0)) > 0
