-- Ten recordings with the most good cy seconds of the default model.
WITH s AS (
  SELECT a.audio_id, a.source_channel, a.source_name, sum(c.duration) AS seconds, count(*) AS clips
  FROM clips c JOIN audio_files a ON c.audio_source_id = a.audio_id
  WHERE c.model_name ILIKE 'voxhen/wav2vec2-xls-cy-en' AND c.language = 'cy' AND c.confidence > 0.5
    AND c.language_isreliable AND c.language_probability = 1.0
  GROUP BY a.audio_id, a.source_channel, a.source_name)
SELECT CAST(row_number() OVER (ORDER BY seconds DESC, audio_id) AS INTEGER) AS rank,
       audio_id, source_channel, source_name, seconds, clips
FROM s ORDER BY seconds DESC, audio_id LIMIT 10
