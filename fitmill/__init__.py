"""Tabular machine learning with Spark: load, clean, profile, encode, fit, evaluate and recommend."""

import sys

from pyspark import cloudpickle

# Pickle the NumPy helpers used in tasks by value, so this package need not be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
