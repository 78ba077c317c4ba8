-- Catalog rows with a repeated natural key or no title.
SELECT a.audio_id, 'duplicate_key' AS problem FROM audio_files a
WHERE EXISTS (SELECT 1 FROM audio_files b WHERE b.source_type = a.source_type AND b.source_id = a.source_id AND b.audio_id < a.audio_id)
UNION ALL
SELECT audio_id, 'no_title' FROM audio_files WHERE source_name IS NULL
