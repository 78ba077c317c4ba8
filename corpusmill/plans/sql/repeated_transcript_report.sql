-- Transcripts held by two or more deduplicated good clips.
WITH g AS (
  SELECT c.*, row_number() OVER (PARTITION BY c.clip_id ORDER BY c.audio_source_id, c.clip_seq, c.model_name) AS rn
  FROM clips c JOIN audio_files a ON c.audio_source_id = a.audio_id
  WHERE c.model_name ILIKE 'voxhen/wav2vec2-xls-cy-en' AND c.language = 'cy' AND c.confidence > 0.5
    AND c.language_isreliable AND c.language_probability = 1.0)
SELECT transcript, count(*) AS clips, sum(duration) AS seconds FROM g WHERE rn = 1
GROUP BY transcript HAVING count(*) >= 2
