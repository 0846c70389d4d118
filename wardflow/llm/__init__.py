"""Preparing text corpora for model training: filtering, deduplication, mixing and tokenization.

All operators process texts without truncation and return an empty result for empty input. Unused
columns are ignored or passed through unchanged, regardless of name, unless an output column has
the same name, in which case it overwrites the input column.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors don't need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
