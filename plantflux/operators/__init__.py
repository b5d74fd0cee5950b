"""DataFrame operators: samples, summaries, retrieval, cleaning, channel lists, catalog, progress."""
