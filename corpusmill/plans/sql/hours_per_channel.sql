-- Per source channel: all and good clips and seconds of the default model.
SELECT a.source_channel, count(*) AS clips, sum(c.duration) AS seconds,
  count(*) FILTER (WHERE c.language = 'cy' AND c.confidence > 0.5 AND c.language_isreliable AND c.language_probability = 1.0) AS good_clips,
  coalesce(sum(c.duration) FILTER (WHERE c.language = 'cy' AND c.confidence > 0.5 AND c.language_isreliable AND c.language_probability = 1.0), 0.0) AS good_seconds
FROM clips c JOIN audio_files a ON c.audio_source_id = a.audio_id
WHERE c.model_name ILIKE 'voxhen/wav2vec2-xls-cy-en' GROUP BY a.source_channel
