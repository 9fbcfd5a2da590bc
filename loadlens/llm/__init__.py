"""Operators for preparing text corpora that language models are trained on.

Each module holds one operator that takes and returns DataFrames; ``queries``
applies them to stored tables.  Worker-side helpers are shipped by value, so
executors need numpy and the named codec libraries but not this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
