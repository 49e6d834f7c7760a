"""Marketing attribution on Apache Spark: compute credit and budgets from ad touchpoint logs."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle by value so the numeric helpers used in tasks are serialized with the task, and the
# package does not have to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
