-- Per catalogued recording: clips, seconds and H:MM:SS of the default model.
WITH s AS (SELECT a.audio_id, count(*) AS clips, sum(c.duration) AS seconds
           FROM clips c JOIN audio_files a ON c.audio_source_id = a.audio_id
           WHERE c.model_name ILIKE 'voxhen/wav2vec2-xls-cy-en' GROUP BY a.audio_id)
SELECT audio_id, clips, seconds, printf('%d:%02d:%02d', CAST(floor(coalesce(seconds,0)) AS BIGINT) // 3600, (CAST(floor(coalesce(seconds,0)) AS BIGINT) // 60) % 60, CAST(floor(coalesce(seconds,0)) AS BIGINT) % 60) AS hms FROM s
