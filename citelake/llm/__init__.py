"""Text preprocessing for language model training: cleaning, deduplication, formatting, packing and sharding.

Nothing else in the library depends on this package. See `README.md` in this directory for the operators.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value to ship it with tasks, so executors need only NumPy, Arrow and the text libraries.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
