"""Operators that turn a text corpus into training data: filtering, deduplication, token counting and packing.

Unless documented otherwise, an operator takes documents with ``doc_id`` and ``text`` columns and returns every row
with its output columns added. Other columns pass through, except that an output column replaces any of the same name.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
