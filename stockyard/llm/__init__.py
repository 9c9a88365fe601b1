"""Preparation of training text: filtering, deduplication, mixing, packing, scoring and search."""

import sys

from pyspark import cloudpickle

# Functions of this package travel to executors whole, so workers need no copy of it.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
