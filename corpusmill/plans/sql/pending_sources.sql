-- Catalog rows without any clip of the default model.
SELECT a.* FROM audio_files a
WHERE NOT EXISTS (SELECT 1 FROM clips c WHERE c.audio_source_id = a.audio_id AND c.model_name ILIKE 'voxhen/wav2vec2-xls-cy-en')
