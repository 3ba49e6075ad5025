"""Operators that prepare a text corpus for training language models.

A corpus is a DataFrame with an integer `doc_id` and a `text` column. All operators handle edge
cases the same way:

- Each input row produces one output row, and empty input produces an empty result.
- Null text is treated as an empty string.
- "Earlier" means a smaller `doc_id`, with nulls last. Rows with the same ID tie: neither is the
  earlier document, so duplicate rows all get the same result.
- Extra columns never collide with an operator's own. They are dropped, or returned unchanged in
  the `doc` struct, which `corpus.as_documents` converts back to a corpus.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
