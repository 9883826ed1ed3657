SELECT *
FROM embeddings
WHERE len([x FOR x IN embedding IF x IS NULL OR NOT isfinite(x)]) = 0
