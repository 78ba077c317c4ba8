-- Archive entries whose file is missing from that folder in the latest scan.
WITH present AS (
  SELECT DISTINCT regexp_extract(path, '([^/]*)/[^/]*$', 1) AS channel_dir, split_part(regexp_extract(path, '[^/]*$'), '__', 1) AS source_id
  FROM media_files WHERE scan_ts = (SELECT max(scan_ts) FROM media_files) AND ends_with(path, '.mp3'))
SELECT DISTINCT d.channel_dir, d.source_id FROM download_archive d
WHERE NOT EXISTS (SELECT 1 FROM present p WHERE p.channel_dir = d.channel_dir AND p.source_id = d.source_id)
