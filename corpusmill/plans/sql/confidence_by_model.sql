-- Per stored model: clips, mean confidence, clips above 0.5 and NULL confidences.
SELECT model_name, count(*) AS clips, avg(confidence) AS mean_confidence,
       count(*) FILTER (WHERE confidence > 0.5) AS above_half,
       count(*) FILTER (WHERE confidence IS NULL) AS null_confidence
FROM clips GROUP BY model_name
