-- Clips, seconds and H:MM:SS per stored model and language.
WITH s AS (SELECT model_name, language, count(*) AS clips, sum(duration) AS seconds FROM clips GROUP BY ALL)
SELECT model_name, language, clips, seconds, printf('%d:%02d:%02d', CAST(floor(coalesce(seconds,0)) AS BIGINT) // 3600, (CAST(floor(coalesce(seconds,0)) AS BIGINT) // 60) % 60, CAST(floor(coalesce(seconds,0)) AS BIGINT) % 60) AS hms FROM s
