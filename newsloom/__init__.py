"""Collects news articles from captured web pages and annotates their Thai text, on Spark."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle the few executor-side helpers by value, so executors don't need the package installed
# and can never run a different version from the driver.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
