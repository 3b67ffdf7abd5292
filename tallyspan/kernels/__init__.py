"""The numpy steps that run inside tasks, each on one bounded block or tile of points."""

import sys

from pyspark import cloudpickle

# Kernels travel with the tasks that call them, so executors need not have this library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
