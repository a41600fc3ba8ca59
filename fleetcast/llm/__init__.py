"""Operators for preparing text corpora: language identification, quality,
near-duplicate detection, mixing, tokenisation, sharding, archives and search."""

import sys

from pyspark import cloudpickle

# Functions of this package travel to the executors with the plan, so that the
# executors need no installed copy of it.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
