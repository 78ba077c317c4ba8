-- Good clips, first row per clip_id by recording, position and model.
WITH g AS (
  SELECT c.*, a.source_type, a.source_id, a.source_channel, a.source_name, a.source_url,
         row_number() OVER (PARTITION BY c.clip_id ORDER BY c.audio_source_id, c.clip_seq, c.model_name) AS rn
  FROM clips c JOIN audio_files a ON c.audio_source_id = a.audio_id
  WHERE c.model_name ILIKE 'voxhen/wav2vec2-xls-cy-en' AND c.language = 'cy' AND c.confidence > 0.5
    AND c.language_isreliable AND c.language_probability = 1.0
)
SELECT clip_id, transcript, start_time, end_time, duration, language, confidence,
       language_isreliable, language_probability,
       source_type, source_id, source_channel, source_name, source_url
FROM g WHERE rn = 1
