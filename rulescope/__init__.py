"""Spark jobs that track government rulemaking and link it to listed companies."""

import sys

from pyspark import cloudpickle

# Pickle the few executor-side functions by value, so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
