"""Jobs that prepare text corpora for language-model training.

Each module holds one job as functions from DataFrames to DataFrames; ``queries`` binds them to
stored tables. Nothing else in the library imports this package. Its functions travel to executors by
value, so executors need NumPy, PyArrow and tokenizers but no copy of this library.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
