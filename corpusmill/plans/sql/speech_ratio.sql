-- Share of speech frames per recording and level; stored copies count once.
WITH f AS (SELECT DISTINCT audio_id, level, frame_idx, is_speech FROM vad_frames)
SELECT audio_id, level, count(*) AS frames, count(*) FILTER (WHERE is_speech) AS speech_frames,
       count(*) FILTER (WHERE is_speech) / count(*) AS ratio
FROM f GROUP BY audio_id, level
