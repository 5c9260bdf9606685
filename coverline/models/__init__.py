"""Classifiers, team ratings and forecast evaluation metrics."""

import sys

from pyspark import cloudpickle

# Pickle the few NumPy helpers used in tasks by value, so executors do not need this library
# installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
