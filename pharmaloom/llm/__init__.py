"""Corpus preparation for language-model training: filtering, deduplication, mixing, tokenization.

The operators accept any DataFrame with a text column and share these conventions:

- Null text is treated as an empty string, and invalid UTF-8 bytes are read as U+FFFD.
- Every input row gets a result, including duplicates. Empty input produces empty output.
- Other columns pass through, unless overwritten by a result column of the same name.
- Results are deterministic and independent of row order and partitioning, so task retries produce
  the same output.
- Operators that need no shuffle also accept streaming DataFrames.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it doesn't have to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
