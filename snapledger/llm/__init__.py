"""Prepare a text corpus for training: score, scan, deduplicate and pack documents.

A document table has an integer ``doc_id`` column and a ``text`` column. Operators read only the
columns they require, so extra columns never affect the result, regardless of their names.
``plans`` applies each operator to the tables in a data directory.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
