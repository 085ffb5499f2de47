"""Operators that turn a text corpus into training data. The rest of the library does not use them.

Each operator takes and returns DataFrames. Unless documented otherwise, it preserves all input rows
and columns, and its output columns overwrite input columns of the same name.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so executors only need dependencies such as NumPy and Arrow.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
