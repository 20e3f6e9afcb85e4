"""Grouping, ranking, joins and pair generation that stay distributed under data skew."""
