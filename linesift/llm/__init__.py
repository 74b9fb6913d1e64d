"""Operators that turn a raw text corpus into training data for language models.

Each operator takes DataFrames and reads only its required columns, so extra columns have no effect
regardless of name. Null text is treated as empty, and empty input produces empty output. Documents
are always processed whole, so each one must fit in a single task's memory.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
