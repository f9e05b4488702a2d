"""Operators that turn a raw text corpus into training data for language models.

Every operator except conversation repair takes a DataFrame of documents with the columns ``doc_id``
and ``text``. All of them process each text in full, without truncation. Unless documented otherwise:

- null text is treated as empty, and invalid UTF-8 bytes are treated as U+FFFD;
- null and duplicate ``doc_id`` values are preserved, and each duplicate row gets its own output row;
- empty input returns an empty DataFrame with the usual schema;
- extra columns are ignored regardless of their names, and filters pass them through unchanged.

Nothing else in the library imports this package.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
