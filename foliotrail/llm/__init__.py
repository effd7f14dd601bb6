"""Prepare a text corpus for training language models: clean, deduplicate, tokenize and shard it.

A corpus is a DataFrame with ``doc_id`` and ``text`` columns. Unless an operator documents otherwise:

- null text is treated as an empty string, and empty input produces empty output;
- duplicate rows count as one document, and each duplicate gets the same output row;
- other columns are never read, and are replaced if their name collides with an output column.

Nothing else in the library imports this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
