-- Recording files of the latest scan.
SELECT path, length FROM media_files
WHERE scan_ts = (SELECT max(scan_ts) FROM media_files) AND ends_with(path, '.mp3')
