"""Trading research on Spark: report ingestion, signal models and steady-equity allocation."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle this package by value, so executors need NumPy, pandas and Arrow installed but not the package itself.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
