"""Operators that turn a raw text corpus into training data for language models.

Documents are rows with an integer ``doc_id`` and a ``text``. All operators follow these rules:

- Null text is treated as empty, and each text is always processed whole.
- Operators that report on documents return one row per input row, including duplicate rows and
  null ids, and ignore columns they do not need.
- Operators that filter or edit documents preserve all input columns, regardless of their names.
- Empty input produces an empty result with the usual schema.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
