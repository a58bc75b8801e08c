"""Vectorised kernels that run inside Spark tasks, each on one block of bounded size.

These modules import nothing else from the library. They are pickled by value with the tasks, so
executors need only NumPy and PyArrow.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
