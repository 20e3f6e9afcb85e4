"""Readers and writers for input tables, the landing zone, published tables and scratch space."""
