"""Load, publish, audit and analyse American-football play data on Apache Spark."""

import sys

from pyspark import cloudpickle

__version__ = "0.2.0"

# Serialize library code with each task so the package does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
