"""Spark jobs for trip, market, knowledge-graph, emission and image analytics."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle the few helpers that run inside tasks by value, so executors need NumPy, pandas and Arrow
# but do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
