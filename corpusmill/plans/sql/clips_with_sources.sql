-- The 'all clips' export rows of the default model.
SELECT c.clip_id, c.transcript, c.start_time, c.end_time, c.duration, c.language, c.confidence,
       c.language_isreliable, c.language_probability,
       a.source_type, a.source_id, a.source_channel, a.source_name, a.source_url
FROM clips c JOIN audio_files a ON c.audio_source_id = a.audio_id
WHERE c.model_name ILIKE 'voxhen/wav2vec2-xls-cy-en'
