"""Citelake: harvest, flatten, summarise and explore scholarly works on Spark."""

__version__ = "0.1.0"
