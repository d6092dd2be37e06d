"""Spark analytics for grid frequency, power prices, vehicle batteries and charging stations."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle this package by value so that the NumPy helpers are serialized with their tasks.
# Executors then need NumPy and PyArrow, but do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
