"""Text preprocessing for LLM training: extraction, filtering, deduplication and tokenization.

Unless documented otherwise, operators handle edge cases as follows:

- Null text is treated as empty. Texts are never truncated, regardless of length.
- The output has one row per input row, so empty input produces empty output.
- A document is identified by its ``doc_id`` and text. Rows that match on both are the same document
  and get the same result. A null ``doc_id`` is kept and sorts last.
- Columns that an operator does not reference are ignored, regardless of their names. Functions that
  filter or rewrite a table pass them through unchanged.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
