"""Video content: the stored files, their embeddings, the index and similarity search."""
