-- Catalog fields parsed from the latest scan's recording files.
SELECT 'youtube' AS source_type,
  split_part(regexp_extract(path, '[^/]*$'), '__', 1) AS source_id,
  regexp_extract(path, '([^/]*)/[^/]*$', 1) AS source_channel,
  CASE WHEN strpos(regexp_extract(path, '[^/]*$'), '__') > 0
       THEN replace(split_part(regexp_extract(path, '[^/]*$'), '__', 2), '.mp3', '') END AS source_name,
  'https://vid.example/' || split_part(regexp_extract(path, '[^/]*$'), '__', 1) AS source_url,
  path AS source_file_path
FROM media_files WHERE scan_ts = (SELECT max(scan_ts) FROM media_files) AND ends_with(path, '.mp3')
