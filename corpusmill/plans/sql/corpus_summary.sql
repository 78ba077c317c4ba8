-- Total, cy and en lines of the all, good and deduplicated sets of the default model.
WITH j AS (
  SELECT c.*, coalesce(c.language = 'cy' AND c.confidence > 0.5 AND c.language_isreliable AND c.language_probability = 1.0, false) AS good
  FROM clips c JOIN audio_files a ON c.audio_source_id = a.audio_id WHERE c.model_name ILIKE 'voxhen/wav2vec2-xls-cy-en'
), d AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY clip_id ORDER BY audio_source_id, clip_seq, model_name) rn FROM j WHERE good) WHERE rn = 1
), sets AS (
  SELECT 'voxhen_wav2vec2-xls-cy-en_clips.tsv' AS dataset, language, duration FROM j
  UNION ALL SELECT 'voxhen_wav2vec2-xls-cy-en_clips_good_cy.tsv', language, duration FROM j WHERE good
  UNION ALL SELECT 'voxhen_wav2vec2-xls-cy-en_clips_good_cy_deduplicated_inprogress.tsv', language, duration FROM d
), names AS (
  SELECT * FROM (VALUES ('voxhen_wav2vec2-xls-cy-en_clips.tsv'), ('voxhen_wav2vec2-xls-cy-en_clips_good_cy.tsv'),
                        ('voxhen_wav2vec2-xls-cy-en_clips_good_cy_deduplicated_inprogress.tsv')) t(dataset)
), langs AS (SELECT * FROM (VALUES (NULL), ('cy'), ('en')) t(language)),
grid AS (SELECT n.dataset, l.language FROM names n CROSS JOIN langs l),
agg AS (
  SELECT g.dataset, g.language, coalesce(sum(s.duration), 0.0) AS seconds, count(s.duration) AS clips
  FROM grid g LEFT JOIN sets s ON s.dataset = g.dataset AND (g.language IS NULL OR s.language = g.language)
  GROUP BY g.dataset, g.language
)
SELECT dataset, language, seconds, clips, printf('%d:%02d:%02d', CAST(floor(coalesce(seconds,0)) AS BIGINT) // 3600, (CAST(floor(coalesce(seconds,0)) AS BIGINT) // 60) % 60, CAST(floor(coalesce(seconds,0)) AS BIGINT) % 60) AS hms,
  CASE WHEN language IS NULL THEN 'Duration of ' || dataset || ' : ' || printf('%d:%02d:%02d', CAST(floor(coalesce(seconds,0)) AS BIGINT) // 3600, (CAST(floor(coalesce(seconds,0)) AS BIGINT) // 60) % 60, CAST(floor(coalesce(seconds,0)) AS BIGINT) % 60)
       ELSE 'Duration of ' || language || ' only : ' || printf('%d:%02d:%02d', CAST(floor(coalesce(seconds,0)) AS BIGINT) // 3600, (CAST(floor(coalesce(seconds,0)) AS BIGINT) // 60) % 60, CAST(floor(coalesce(seconds,0)) AS BIGINT) % 60) || ' from ' || clips || ' clips' END AS line
FROM agg
