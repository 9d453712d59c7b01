"""Text corpus preprocessing for language model training: filtering, deduplication and tokenization.

Operators take a DataFrame of documents with an integer ``doc_id`` and a string ``text``. Scoring
and metric operators read only their documented columns. Filters pass all other columns through,
regardless of name. Each operator's docstring describes how it handles edge cases.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so it ships with each task and need not be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
