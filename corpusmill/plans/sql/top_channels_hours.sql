-- Five source channels with the most seconds of the default model.
WITH s AS (
  SELECT a.source_channel, sum(c.duration) AS seconds, count(*) AS clips
  FROM clips c JOIN audio_files a ON c.audio_source_id = a.audio_id
  WHERE c.model_name ILIKE 'voxhen/wav2vec2-xls-cy-en' AND a.source_channel IS NOT NULL GROUP BY a.source_channel)
SELECT CAST(row_number() OVER (ORDER BY seconds DESC, source_channel COLLATE "C") AS INTEGER) AS rank,
       source_channel, seconds, clips
FROM s ORDER BY seconds DESC, source_channel COLLATE "C" LIMIT 5
