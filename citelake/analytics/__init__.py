"""Bibliometric measures of topics, works, authors, institutions and concepts."""
