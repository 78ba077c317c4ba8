-- Per recording clipped by both default models: rows and seconds of each.
WITH s AS (
  SELECT audio_source_id,
    count(*) FILTER (WHERE model_name ILIKE 'voxhen/wav2vec2-xls-cy-en') AS clips_a,
    coalesce(sum(duration) FILTER (WHERE model_name ILIKE 'voxhen/wav2vec2-xls-cy-en'), 0.0) AS seconds_a,
    count(*) FILTER (WHERE model_name ILIKE 'voxhen/wav2vec2-base-cy') AS clips_b,
    coalesce(sum(duration) FILTER (WHERE model_name ILIKE 'voxhen/wav2vec2-base-cy'), 0.0) AS seconds_b
  FROM clips GROUP BY audio_source_id)
SELECT * FROM s WHERE clips_a > 0 AND clips_b > 0
