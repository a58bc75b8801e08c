"""Vectorised kernels that run inside Spark tasks, each on a single batch or block of bounded size.

These modules import only other kernels. They are pickled by value and shipped with the tasks, so
the library does not need to be installed on the executors.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
