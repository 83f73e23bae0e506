"""Corpus preparation for training language models: filtering, deduplication, scanning,
tokenization and packing of large text tables, and vector search over embeddings.

Functions that run in Python workers are sent there by value, so executors need only
pyspark, numpy, pyarrow and the library that an operator names, not this package.
"""

import lodgeflow
from lodgeflow.session import ship_by_value

ship_by_value(lodgeflow)
