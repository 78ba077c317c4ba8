-- Catalogued downloads absent from the latest scan, with their last sighting.
SELECT a.audio_id, a.source_file_path, (SELECT max(m.scan_ts) FROM media_files m WHERE m.path = a.source_file_path) AS last_seen
FROM audio_files a
WHERE a.source_type = 'youtube'
  AND NOT EXISTS (SELECT 1 FROM media_files m WHERE m.path = a.source_file_path AND m.scan_ts = (SELECT max(scan_ts) FROM media_files))
