-- Recordings whose folder changed between consecutive scans.
WITH p AS (SELECT scan_ts, split_part(regexp_extract(path, '[^/]*$'), '__', 1) AS source_id, path
           FROM media_files WHERE ends_with(path, '.mp3')),
per AS (SELECT source_id, scan_ts, regexp_extract(max(path), '([^/]*)/[^/]*$', 1) AS channel FROM p GROUP BY source_id, scan_ts),
s AS (SELECT scan_ts, row_number() OVER (ORDER BY scan_ts) AS seq FROM (SELECT DISTINCT scan_ts FROM media_files)),
q AS (SELECT per.*, s.seq FROM per JOIN s USING (scan_ts))
SELECT cur.source_id, cur.scan_ts, prev.channel AS from_channel, cur.channel AS to_channel
FROM q cur JOIN q prev ON prev.source_id = cur.source_id AND prev.seq + 1 = cur.seq
WHERE prev.channel <> cur.channel
