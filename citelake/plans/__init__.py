"""Batch jobs that run the operators against lake tables and report the results."""
