"""The numpy and Arrow steps that run inside tasks, each on a bounded slice of texts, block of sets or shard."""

import sys

from pyspark import cloudpickle

# Kernels travel with the tasks that call them, so executors need not have this library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
