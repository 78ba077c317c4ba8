-- Best-beam text, beam count and confidence of every segment with beams.
WITH v AS (SELECT model_name, token_id, CASE WHEN token = '|' THEN ' ' ELSE token END AS token FROM vocabulary),
b AS (SELECT audio_id, segment_idx, model_name, beams, beams[1].tokens AS toks,
             list_transform(beams, lambda x: abs(x.score)) AS xs FROM beam_results WHERE len(beams) > 0),
e AS (SELECT audio_id, segment_idx, model_name, toks, unnest(range(len(toks))) AS pos FROM b),
t AS (SELECT e.audio_id, e.segment_idx, string_agg(coalesce(v.token, ''), '' ORDER BY e.pos) AS text
      FROM e LEFT JOIN v ON v.model_name = e.model_name AND v.token_id = e.toks[e.pos + 1] GROUP BY 1, 2)
SELECT b.audio_id, b.segment_idx, coalesce(t.text, '') AS text, CAST(len(b.beams) AS INTEGER) AS n_beams,
       round_even(exp(xs[1] - list_max(xs)) / list_sum(list_transform(xs, lambda v: exp(v - list_max(xs)))) * 1000, 0) / 1000 AS confidence
FROM b LEFT JOIN t ON t.audio_id = b.audio_id AND t.segment_idx = b.segment_idx
