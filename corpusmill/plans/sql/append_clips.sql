-- The clip table after appending the clips as one batch: every row, repeats kept.
SELECT * FROM clips
