"""Preparing text corpora for training language models: operators over documents, pages and embeddings."""
