-- Clip ids in more than one row, with distinct recordings, transcripts and models.
SELECT clip_id, count(*) AS rows, count(DISTINCT audio_source_id) AS recordings,
       count(DISTINCT transcript) AS transcripts, count(DISTINCT model_name) AS models
FROM clips GROUP BY clip_id HAVING count(*) > 1
