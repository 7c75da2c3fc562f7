"""Preparing text corpora for language models: filtering, de-duplication, privacy, tokens and archives.

Every operator is a function over DataFrames.  Functions that run in Python
workers travel with their tasks by value, so executors need NumPy and PyArrow
but not this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
