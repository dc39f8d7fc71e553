"""Operators that prepare a text corpus for training language models.

Each operator takes a DataFrame and returns it with additional columns. Shared conventions:

* Null text is treated as an empty string, and long texts are never truncated.
* A word is a run of characters other than space, tab and the ASCII line breaks.
* Where order matters, documents are sorted by id, nulls last.
* Input columns pass through, unless an output column of the same name overwrites them. Temporary
  columns never collide with input columns.
* An empty input produces an empty DataFrame with the usual output schema.

Nothing else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
