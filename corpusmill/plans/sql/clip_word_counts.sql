-- Clips of the default model per number of space-separated words.
SELECT CAST(len(list_filter(string_split(transcript, ' '), lambda x: x <> '')) AS INTEGER) AS n_words, count(*) AS clips
FROM clips WHERE model_name ILIKE 'voxhen/wav2vec2-xls-cy-en' GROUP BY 1
