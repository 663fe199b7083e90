"""Text preprocessing for LLM training: filtering, deduplication, mixing and packing."""

import sys

from pyspark import cloudpickle

# Pickle this package by value so executors don't need it installed. This requires that
# functions and classes used in tasks never reference the rest of the library.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
