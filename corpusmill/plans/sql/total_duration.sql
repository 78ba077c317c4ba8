-- Total seconds, clips and H:MM:SS of the default model's joined clips.
WITH j AS (SELECT c.duration FROM clips c JOIN audio_files a ON c.audio_source_id = a.audio_id WHERE c.model_name ILIKE 'voxhen/wav2vec2-xls-cy-en')
SELECT coalesce(sum(duration), 0.0) AS seconds, count(*) AS clips, printf('%d:%02d:%02d', CAST(floor(coalesce(sum(duration),0)) AS BIGINT) // 3600, (CAST(floor(coalesce(sum(duration),0)) AS BIGINT) // 60) % 60, CAST(floor(coalesce(sum(duration),0)) AS BIGINT) % 60) AS hms FROM j
