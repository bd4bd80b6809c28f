"""Operators that turn raw text and web pages into a training corpus for language models.

Unless documented otherwise, an operator takes documents with ``doc_id`` and ``text`` columns, treats null text as an
empty string, ignores extra columns regardless of their names, and returns an empty result for empty input.

Operators may run Spark jobs eagerly. The results are stored under ``spark.checkpoint.dir``.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value, so executors need the third-party libraries installed but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
