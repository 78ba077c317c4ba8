-- Greedy CTC: best id per step (smallest on ties), repeats merged, blanks dropped, spaces trimmed.
WITH v AS (SELECT model_name, token_id, CASE WHEN token = '|' THEN ' ' ELSE token END AS token FROM vocabulary),
a AS (SELECT audio_id, segment_idx, model_name,
             list_transform(logits, lambda s: list_position(s, list_max(s)) - 1) AS ids FROM segment_logits),
c AS (SELECT audio_id, segment_idx, model_name,
             list_filter(list_filter(ids, lambda x, i: i = 1 OR x <> ids[i - 1]), lambda x: x <> 0) AS ids FROM a),
e AS (SELECT audio_id, segment_idx, model_name, ids, unnest(range(len(ids))) AS pos FROM c),
t AS (SELECT e.audio_id, e.segment_idx, string_agg(coalesce(v.token, ''), '' ORDER BY e.pos) AS text
      FROM e LEFT JOIN v ON v.model_name = e.model_name AND v.token_id = e.ids[e.pos + 1] GROUP BY 1, 2)
SELECT c.audio_id, c.segment_idx, trim(coalesce(t.text, '')) AS text
FROM c LEFT JOIN t ON t.audio_id = c.audio_id AND t.segment_idx = c.segment_idx
