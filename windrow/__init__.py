"""Windrow: build context/target windows from token sequences and train regression networks on them with Spark."""

import sys

from pyspark import cloudpickle

# Serialize task functions by value, so executors need numpy and pyarrow but do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
