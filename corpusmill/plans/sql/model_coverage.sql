-- Per catalogued recording: sorted distinct models and clip rows.
SELECT a.audio_id,
       coalesce(list_sort(list(DISTINCT c.model_name) FILTER (WHERE c.model_name IS NOT NULL)), []) AS models,
       count(c.audio_source_id) AS clips
FROM audio_files a LEFT JOIN clips c ON c.audio_source_id = a.audio_id
GROUP BY a.audio_id
