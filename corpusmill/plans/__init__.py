"""Jobs: each reads the corpus tables under a folder and returns the result DataFrame."""
