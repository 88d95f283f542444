"""Prepare raw text as training data for language models.

Documents are rows with an integer ``doc_id`` and a ``text``. Null text is treated as empty, and words are
delimited by ASCII whitespace. Operators read only their documented columns, so other columns can have any
name. Operators that return input rows pass them through unchanged.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value, so executors need only its third-party dependencies installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
