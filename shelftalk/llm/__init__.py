"""Corpus preparation for language model training: filtering, deduplication, scoring, packing.

Every operator takes a DataFrame of documents with an integer ``doc_id`` and a ``text``. Unless its
docstring says otherwise:

- null text is treated as empty, and texts of any length are processed without truncation;
- a null ``doc_id`` sorts last;
- duplicate rows and duplicate ids are allowed, and each row gets its own result;
- empty input produces an empty result;
- other columns are ignored, or passed through where the documents themselves are returned, in
  which case a result column replaces an input column of the same name.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
