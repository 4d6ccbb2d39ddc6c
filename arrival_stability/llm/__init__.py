"""Operators that prepare a text corpus for training language models.

Task functions are pickled by value, so executors need numpy, pandas, pyarrow, xxhash and tokenizers installed,
but not this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
