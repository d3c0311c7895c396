"""Operators that prepare text corpora and embeddings for training language models.

Nothing else in the library imports this package. Its numpy kernels are pickled by value with each task, so executors
need numpy and pyarrow but do not need this library installed.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
