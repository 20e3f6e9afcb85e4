"""Structured Streaming jobs that incrementally update tables as batches land."""
