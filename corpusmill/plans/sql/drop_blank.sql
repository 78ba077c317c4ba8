-- Clips whose transcript has a character outside Unicode White_Space.
SELECT * FROM clips
WHERE NOT regexp_full_match(transcript, '[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*')
