"""Forecasting and sequence analytics on Apache Spark."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle the package's code by value into task closures, so it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
