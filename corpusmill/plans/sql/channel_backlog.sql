-- Per manifest channel: listed, archived and planned items.
WITH ch AS (SELECT DISTINCT regexp_replace(line, '^\s+|\s+$', '', 'g') AS channel FROM channel_manifest WHERE NOT starts_with(line, '#')),
chans AS (SELECT channel, replace(channel, '/', '_') AS channel_dir FROM ch WHERE channel <> ''),
listed AS (SELECT DISTINCT c.channel, c.channel_dir, l.source_id FROM chans c JOIN channel_listing l ON l.channel = c.channel),
marked AS (SELECT l.*, EXISTS (SELECT 1 FROM download_archive d WHERE d.channel_dir = l.channel_dir AND d.source_id = l.source_id) AS got FROM listed l)
SELECT c.channel, count(m.source_id) AS listed, count(*) FILTER (WHERE m.got) AS archived,
       count(m.source_id) - count(*) FILTER (WHERE m.got) AS planned
FROM chans c LEFT JOIN marked m ON m.channel = c.channel GROUP BY c.channel
