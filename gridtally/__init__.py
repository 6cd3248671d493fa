"""Spark jobs for the hourly carbon intensity of electricity grid zones."""

import sys

from pyspark import cloudpickle

__version__ = "0.3.0"

# Pickle the few Python functions that run on executors by value, so the package only needs to be
# installed on the driver.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
