"""Column expressions: text, numbers, dates, URLs, names, arrays, chunks and embeddings."""
