-- Report lines for cy and en, zero rows included.
WITH j AS (SELECT c.language, c.duration FROM clips c JOIN audio_files a ON c.audio_source_id = a.audio_id WHERE c.model_name ILIKE 'voxhen/wav2vec2-xls-cy-en'),
l AS (SELECT * FROM (VALUES ('cy'), ('en')) t(language)),
s AS (SELECT l.language, coalesce(sum(j.duration), 0.0) AS seconds, count(j.duration) AS clips
      FROM l LEFT JOIN j ON j.language = l.language GROUP BY l.language)
SELECT language, seconds, clips, printf('%d:%02d:%02d', CAST(floor(coalesce(seconds,0)) AS BIGINT) // 3600, (CAST(floor(coalesce(seconds,0)) AS BIGINT) // 60) % 60, CAST(floor(coalesce(seconds,0)) AS BIGINT) % 60) AS hms,
       'Duration of ' || language || ' only : ' || printf('%d:%02d:%02d', CAST(floor(coalesce(seconds,0)) AS BIGINT) // 3600, (CAST(floor(coalesce(seconds,0)) AS BIGINT) // 60) % 60, CAST(floor(coalesce(seconds,0)) AS BIGINT) % 60) || ' from ' || clips || ' clips' AS line
FROM s
