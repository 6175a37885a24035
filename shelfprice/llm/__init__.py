"""Prepare text corpora for language model training.

The operators filter, deduplicate, tokenise, pack and shard document tables with ``doc_id`` and
``text`` columns. ``jobs`` applies them to the tables in a data directory.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
