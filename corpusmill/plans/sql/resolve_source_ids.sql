-- Latest scan's keys with their smallest catalog id, or 0.
WITH p AS (SELECT DISTINCT 'youtube' AS source_type,
  split_part(regexp_extract(path, '[^/]*$'), '__', 1) AS source_id,
  regexp_extract(path, '([^/]*)/[^/]*$', 1) AS source_channel,
  CASE WHEN strpos(regexp_extract(path, '[^/]*$'), '__') > 0
       THEN replace(split_part(regexp_extract(path, '[^/]*$'), '__', 2), '.mp3', '') END AS source_name,
  'https://vid.example/' || split_part(regexp_extract(path, '[^/]*$'), '__', 1) AS source_url,
  path AS source_file_path FROM media_files WHERE scan_ts = (SELECT max(scan_ts) FROM media_files) AND ends_with(path, '.mp3')),
k AS (SELECT DISTINCT source_type, source_id FROM p)
SELECT k.source_type, k.source_id, coalesce(min(a.audio_id), 0) AS audio_id
FROM k LEFT JOIN audio_files a ON a.source_type = k.source_type AND a.source_id = k.source_id
GROUP BY k.source_type, k.source_id
