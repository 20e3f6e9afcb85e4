"""Analyses of the co-author network.

The network is stored as a bipartite author-team graph, and values propagate from authors to teams and back.
A consortium of 5,000 authors therefore costs 5,000 rows per iteration instead of 12 million pairs.
"""
