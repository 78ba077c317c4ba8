-- Clips and seconds per language of the default model's catalogued clips.
SELECT c.language, count(*) AS clips, sum(c.duration) AS seconds
FROM clips c JOIN audio_files a ON c.audio_source_id = a.audio_id
WHERE c.model_name ILIKE 'voxhen/wav2vec2-xls-cy-en' GROUP BY c.language
