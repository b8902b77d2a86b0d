"""Prepare text corpora for language model training: filtering, deduplication, tokenization and search.

Operators take a DataFrame with ``doc_id`` and ``text`` columns and ignore all others, so extra
columns cannot collide with output columns. ``jobs`` applies them to the tables in a directory.
"""

import sys

from pyspark import cloudpickle

# Pickle task functions by value, so executors need the third-party dependencies but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
