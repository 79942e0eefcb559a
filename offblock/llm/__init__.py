"""Operators that turn a text corpus into training data for language models.

All operators follow these conventions; see each operator's docstring for specifics.

* Documents are rows with an integer ``doc_id`` and a ``text``. Other columns are never read.
  Operators that return their input rows pass those columns through, and an added column
  overwrites any existing column of the same name.
* Documents are ordered by ``doc_id`` (nulls last), then by a hash of the text. "Earliest" and
  "later" refer to this order. Rows with the same id and text are treated as one document and
  get the same result.
* Offsets are zero-based code point positions in the original text, and span ends are exclusive.
* An empty input produces an empty output.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
