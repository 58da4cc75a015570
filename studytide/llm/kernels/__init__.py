"""Array kernels that the text operators run on bounded-size batches inside Spark tasks.

The kernels are pickled by value with each task, so executors do not need this package installed.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
