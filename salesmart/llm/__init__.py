"""Operators that turn a raw text corpus into training data for language models.

Document operators take a DataFrame with an integer ``doc_id`` and a string ``text``. They handle edge cases alike:

- Null text is treated as empty, and an empty table produces an empty result.
- A null ``doc_id`` sorts last.
- Rows with the same id and text are one document, and each row gets a result. Rows that share only an id are
  distinct documents, ordered by text hash.
- Other columns may have any name. When an operator passes them through, output columns replace those of the same name.

Intermediate tables are written under ``spark.checkpoint.dir``, so that results survive executor loss.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
