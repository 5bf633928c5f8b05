"""Operators that prepare text corpora for training language models.

Functions that run inside Python tasks are pickled by value, so executors
need numpy, pandas and pyarrow (and ``tokenizers`` for the encoder), but not
this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
