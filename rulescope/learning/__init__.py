"""Models trained on the corpus itself, for users without a hosted classifier or embedding model."""
