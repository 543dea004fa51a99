"""Index documents as embedded chunks and retrieve relevant chunks for batches of questions."""
