"""Operators that turn a table of documents into training data for language models.

Each takes a DataFrame with an integer `doc_id` and a string `text`, and follows these rules:

- Null text is treated as an empty string, and text of any length is processed without truncation.
- `doc_id` may be null or duplicated. Every row is treated as a separate document.
- Empty input produces an empty result with the usual schema.
- Other columns may have any name. Operators that return documents pass them through unchanged, except that
  an added column replaces an existing one of the same name. Reports omit them.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
