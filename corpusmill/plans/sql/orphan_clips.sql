-- Clips whose recording id is not in the catalog, per id and model.
SELECT audio_source_id, model_name, count(*) AS clips, sum(duration) AS seconds
FROM clips c
WHERE NOT EXISTS (SELECT 1 FROM audio_files a WHERE a.audio_id = c.audio_source_id)
GROUP BY audio_source_id, model_name
