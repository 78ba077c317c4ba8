-- Clips of the default model, matched by case-insensitive LIKE.
SELECT * FROM clips WHERE model_name ILIKE 'voxhen/wav2vec2-xls-cy-en'
