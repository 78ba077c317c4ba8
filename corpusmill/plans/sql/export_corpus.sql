-- Rows and seconds of the all, good and deduplicated exports of the default model.
WITH j AS (
  SELECT c.*, coalesce(c.language = 'cy' AND c.confidence > 0.5 AND c.language_isreliable AND c.language_probability = 1.0, false) AS good
  FROM clips c JOIN audio_files a ON c.audio_source_id = a.audio_id WHERE c.model_name ILIKE 'voxhen/wav2vec2-xls-cy-en'
), d AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY clip_id ORDER BY audio_source_id, clip_seq, model_name) rn FROM j WHERE good) WHERE rn = 1
)
SELECT 'voxhen_wav2vec2-xls-cy-en_clips.tsv' AS dataset, count(*) AS rows, coalesce(sum(duration), 0.0) AS seconds FROM j
UNION ALL SELECT 'voxhen_wav2vec2-xls-cy-en_clips_good_cy.tsv', count(*), coalesce(sum(duration), 0.0) FROM j WHERE good
UNION ALL SELECT 'voxhen_wav2vec2-xls-cy-en_clips_good_cy_deduplicated_inprogress.tsv', count(*), coalesce(sum(duration), 0.0) FROM d
