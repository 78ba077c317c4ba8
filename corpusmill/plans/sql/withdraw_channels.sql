-- Downloaded recordings whose channel isn't in the manifest, with the clips that leave the corpus with them.
WITH listed AS (SELECT DISTINCT regexp_replace(replace(regexp_replace(line, '^\s+|\s+$', '', 'g'), '/', '_'), '_streams$', '') AS channel
  FROM channel_manifest WHERE NOT starts_with(line, '#') AND trim(line, E' \t\r') <> ''),
gone AS (SELECT * FROM audio_files WHERE source_type = 'youtube'
  AND coalesce(regexp_replace(replace(source_channel, '/', '_'), '_streams$', '') NOT IN (SELECT channel FROM listed), true)),
kept AS (SELECT DISTINCT clip_id FROM clips WHERE audio_source_id IS NULL OR audio_source_id NOT IN (SELECT audio_id FROM gone)),
per AS (SELECT audio_source_id, count(*) AS clips, CAST(sum(CAST(duration AS DECIMAL(38, 18))) AS DOUBLE) AS seconds,
    count(DISTINCT c.clip_id) FILTER (k.clip_id IS NULL) AS lost_audio
  FROM clips c LEFT JOIN kept k ON c.clip_id = k.clip_id GROUP BY audio_source_id)
SELECT g.audio_id, g.source_id, g.source_channel, coalesce(p.clips, 0) AS clips, coalesce(p.seconds, 0) AS seconds, coalesce(p.lost_audio, 0) AS lost_audio
FROM gone g LEFT JOIN per p ON p.audio_source_id = g.audio_id
