"""Operators for preparing language-model training data from text, chat and embedding tables.

Functions that run in Spark's Python workers travel there with the job, so executors need
numpy and pyarrow but no installed copy of this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
