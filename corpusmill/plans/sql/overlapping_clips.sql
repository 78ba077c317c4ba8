-- Overlapping clip pairs within one recording and model.
WITH r AS (SELECT DISTINCT ON (audio_source_id, model_name, clip_seq) audio_source_id, model_name, clip_seq, start_time, end_time FROM clips)
SELECT a.audio_source_id, a.model_name, a.clip_seq AS seq_a, b.clip_seq AS seq_b,
       least(a.end_time, b.end_time) - greatest(a.start_time, b.start_time) AS overlap_seconds
FROM r a JOIN r b ON a.audio_source_id = b.audio_source_id AND a.model_name = b.model_name
 AND a.clip_seq < b.clip_seq AND a.start_time < b.end_time AND b.start_time < a.end_time
