"""Operators that prepare text for language-model training, each a Spark job over documents.

The Python functions of this package are pickled by value, so executors run
them without having the package installed.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
