"""Models trained on the corpus and the flat table."""
