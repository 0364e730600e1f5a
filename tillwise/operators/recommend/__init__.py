"""Product recommendations: matrix factorisation, vector search and candidate ranking."""
