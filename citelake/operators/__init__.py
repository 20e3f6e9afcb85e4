"""Transformations between the corpus, landed batches, flat table, data marts and dashboard."""
