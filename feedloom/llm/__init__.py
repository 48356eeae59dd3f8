"""Operators that prepare a text corpus for training language models.

A corpus is a DataFrame with an integer ``doc_id`` and a ``text`` column. IDs may be null or duplicated,
and other columns may have any name. Operators that add columns preserve the existing ones, except that
a new column replaces one with the same name. Invalid UTF-8 bytes in a text are decoded as U+FFFD.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so it does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
