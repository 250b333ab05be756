"""Operators that prepare web-scale text for language-model training.

Each module holds one operator over plain DataFrames and a ``*_job`` that
applies it to the tables of a folder.  Nothing outside this package needs it.
"""

import sys

from pyspark import cloudpickle

# Tasks carry this package's functions with them, so executors need no copy of it.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
