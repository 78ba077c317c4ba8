-- Softmax of the first beam over absolute scores, rounded half-to-even to three decimals.
WITH b AS (SELECT audio_id, segment_idx, list_transform(beams, lambda x: abs(x.score)) AS xs FROM beam_results WHERE len(beams) > 0)
SELECT audio_id, segment_idx,
       round_even(exp(xs[1] - list_max(xs)) / list_sum(list_transform(xs, lambda v: exp(v - list_max(xs)))) * 1000, 0) / 1000 AS confidence
FROM b
