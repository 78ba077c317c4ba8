-- Per recording and model: clips, span, spoken seconds and longest gap.
WITH r AS (SELECT DISTINCT ON (audio_source_id, model_name, clip_seq) * FROM clips),
g AS (SELECT *, lead(start_time) OVER (PARTITION BY audio_source_id, model_name ORDER BY clip_seq) - end_time AS gap FROM r)
SELECT audio_source_id, model_name, count(*) AS clips, min(start_time) AS first_start, max(end_time) AS last_end,
       sum(duration) AS spoken_seconds, max(gap) AS max_gap
FROM g GROUP BY audio_source_id, model_name
