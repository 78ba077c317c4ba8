WITH heard AS (SELECT DISTINCT audio_source_id AS id, clip_id FROM clips),
sets AS (SELECT id, clip_id, count(*) OVER (PARTITION BY clip_id) AS n FROM heard QUALIFY n <= 20),
sizes AS (SELECT id, count(*) AS size FROM sets GROUP BY id)
SELECT a.id AS audio_id_a, b.id AS audio_id_b, count(*) AS shared, count(*) / least(any_value(x.size), any_value(y.size)) AS share
FROM sets a JOIN sets b ON a.clip_id = b.clip_id AND a.id < b.id JOIN sizes x ON x.id = a.id JOIN sizes y ON y.id = b.id
GROUP BY a.id, b.id HAVING count(*) >= 0.5 * least(any_value(x.size), any_value(y.size))
