-- Clip rows that pass validation: required fields present, transcript not blank, end not before start.
SELECT * FROM clips
WHERE audio_source_id IS NOT NULL AND clip_id IS NOT NULL AND transcript IS NOT NULL AND model_name IS NOT NULL
  AND start_time IS NOT NULL AND end_time IS NOT NULL AND end_time >= start_time
  AND NOT regexp_full_match(transcript, '[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*')
