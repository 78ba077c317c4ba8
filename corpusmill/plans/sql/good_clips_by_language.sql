-- Gate size for every detected language of the default model's joined clips.
WITH j AS (
  SELECT c.* FROM clips c JOIN audio_files a ON c.audio_source_id = a.audio_id
  WHERE c.model_name ILIKE 'voxhen/wav2vec2-xls-cy-en' AND c.language IS NOT NULL
), p AS (
  SELECT *, coalesce(confidence > 0.5 AND language_isreliable AND language_probability = 1.0, false) AS ok FROM j
)
SELECT language, count(*) FILTER (WHERE ok) AS clips,
       coalesce(sum(duration) FILTER (WHERE ok), 0.0) AS seconds,
       count(DISTINCT clip_id) FILTER (WHERE ok) AS distinct_clips
FROM p GROUP BY language
