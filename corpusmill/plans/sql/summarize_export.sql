-- Total, cy and en lines of the good export of the default model.
WITH g AS (
  SELECT c.language, c.duration FROM clips c JOIN audio_files a ON c.audio_source_id = a.audio_id
  WHERE c.model_name ILIKE 'voxhen/wav2vec2-xls-cy-en' AND c.language = 'cy' AND c.confidence > 0.5 AND c.language_isreliable AND c.language_probability = 1.0),
l AS (SELECT * FROM (VALUES (NULL), ('cy'), ('en')) t(language)),
s AS (SELECT l.language, coalesce(sum(g.duration), 0.0) AS seconds, count(g.duration) AS clips
      FROM l LEFT JOIN g ON l.language IS NULL OR g.language = l.language GROUP BY l.language)
SELECT language, seconds, clips, printf('%d:%02d:%02d', CAST(floor(seconds) AS BIGINT) // 3600, (CAST(floor(seconds) AS BIGINT) // 60) % 60, CAST(floor(seconds) AS BIGINT) % 60) AS hms,
  CASE WHEN language IS NULL THEN 'Duration of voxhen_wav2vec2-xls-cy-en_clips_good_cy.tsv : ' || printf('%d:%02d:%02d', CAST(floor(seconds) AS BIGINT) // 3600, (CAST(floor(seconds) AS BIGINT) // 60) % 60, CAST(floor(seconds) AS BIGINT) % 60)
       ELSE 'Duration of ' || language || ' only : ' || printf('%d:%02d:%02d', CAST(floor(seconds) AS BIGINT) // 3600, (CAST(floor(seconds) AS BIGINT) // 60) % 60, CAST(floor(seconds) AS BIGINT) % 60) || ' from ' || clips || ' clips' END AS line
FROM s
