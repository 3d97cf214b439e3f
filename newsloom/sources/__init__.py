"""Readers and writers: input tables, corpora, fetches, staging tables and the article store."""
