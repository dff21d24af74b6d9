"""Operators that prepare text corpora for training language models.

Functions of this package are sent to the executors by value, so the package
has to be installed on the driver only.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
