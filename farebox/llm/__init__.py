"""Corpus preparation for LLM training: extraction, filtering, deduplication and tokenization.

Operators take documents with an integer `doc_id` and a string `text`. Unless documented otherwise,
they return one row per input row (including duplicates), treat null text as empty, and overwrite
input columns that share a name with an output column. Operators that work on characters decode
invalid UTF-8 as U+FFFD.
"""

from pyspark import cloudpickle

import farebox

# Pickle kernels by value with their tasks, so executors do not need the library installed.
cloudpickle.register_pickle_by_value(farebox)
