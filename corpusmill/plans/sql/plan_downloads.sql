-- Listed items of manifest channels not yet in their folder's download archive.
WITH ch AS (SELECT DISTINCT regexp_replace(line, '^\s+|\s+$', '', 'g') AS channel FROM channel_manifest WHERE NOT starts_with(line, '#')),
chans AS (SELECT channel, replace(channel, '/', '_') AS channel_dir FROM ch WHERE channel <> '')
SELECT DISTINCT c.channel, c.channel_dir, l.source_id
FROM chans c JOIN channel_listing l ON l.channel = c.channel
WHERE NOT EXISTS (SELECT 1 FROM download_archive d WHERE d.channel_dir = c.channel_dir AND d.source_id = l.source_id)
