-- Each position of every segment's best beam: token string ('|' as a space) and time in seconds.
WITH v AS (SELECT model_name, token_id, CASE WHEN token = '|' THEN ' ' ELSE token END AS token FROM vocabulary),
b AS (SELECT audio_id, segment_idx, start_ms, end_ms, model_name, n_steps, beams[1] AS best FROM beam_results WHERE len(beams) > 0),
p AS (SELECT b.*, unnest(range(len(best.tokens))) AS pos FROM b)
SELECT p.audio_id, p.segment_idx, CAST(p.pos AS INTEGER) AS pos, v.token AS ch,
       p.start_ms / 1000.0::DOUBLE + p.best.steps[p.pos + 1] * ((p.end_ms - p.start_ms) / 1000.0::DOUBLE / p.n_steps) AS ts
FROM p LEFT JOIN v ON v.model_name = p.model_name AND v.token_id = p.best.tokens[p.pos + 1]
