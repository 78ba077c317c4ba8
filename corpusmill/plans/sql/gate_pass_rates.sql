-- Per language: clips, gate passes and pass rate of the default model.
WITH s AS (
  SELECT c.language, count(*) AS clips,
    count(*) FILTER (WHERE c.language IS NOT NULL AND c.confidence > 0.5 AND c.language_isreliable AND c.language_probability = 1.0) AS passed
  FROM clips c JOIN audio_files a ON c.audio_source_id = a.audio_id
  WHERE c.model_name ILIKE 'voxhen/wav2vec2-xls-cy-en' GROUP BY c.language)
SELECT language, clips, passed, passed / clips AS pass_rate FROM s
