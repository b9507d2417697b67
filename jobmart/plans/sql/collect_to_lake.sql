SELECT * EXCLUDE (path) FROM flattened WHERE path IS NULL
