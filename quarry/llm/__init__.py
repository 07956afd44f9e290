"""Operators that prepare text corpora for training language models.

Each module holds one operator on DataFrames of documents, pages or vectors;
``queries`` applies them to the stored tables.  Functions that run inside
tasks are shipped by value, so executors need no installed copy of the package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
