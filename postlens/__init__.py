"""Audience, next-day activity and post-content analytics on Apache Spark."""

import sys

from pyspark import cloudpickle

# Pickle by value so the few functions that run in Python workers are serialized with the task.
# Executors need NumPy, pandas and PyArrow, but do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
