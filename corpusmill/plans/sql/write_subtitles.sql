-- One SubRip text for each recording and model that transcribed it.
WITH once AS (SELECT DISTINCT ON (audio_source_id, model_name, clip_seq) * FROM clips),
plain AS (SELECT *, trim(regexp_replace(transcript, '[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ' ', 'g')) AS line,
    CAST(floor(start_time * 1000) AS BIGINT) AS a, CAST(floor(end_time * 1000) AS BIGINT) AS b
  FROM once WHERE isfinite(start_time) AND isfinite(end_time) AND start_time >= 0 AND end_time >= start_time),
cues AS (SELECT *, row_number() OVER (PARTITION BY audio_source_id, model_name ORDER BY start_time, clip_seq) AS n FROM plain WHERE line <> '')
SELECT audio_source_id, model_name, count(*) AS cues,
  string_agg(format(E'{}\n{:02d}:{:02d}:{:02d},{:03d} --> {:02d}:{:02d}:{:02d},{:03d}\n{}\n\n', n, a // 3600000, a // 60000 % 60, a // 1000 % 60, a % 1000,
    b // 3600000, b // 60000 % 60, b // 1000 % 60, b % 1000, line), '' ORDER BY n) AS srt
FROM cues GROUP BY audio_source_id, model_name
