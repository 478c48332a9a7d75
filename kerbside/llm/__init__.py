"""Text corpus preparation for LLM training: filter, deduplicate, mix, encode and pack.

Operators take a DataFrame of documents with an integer ``doc_id`` and a string ``text``. Unless
documented otherwise:

- null text is treated as an empty string, and text is never truncated;
- ``doc_id`` may be null or non-unique, and every row is processed, including exact duplicates;
- extra columns may have any name, including names that an operator uses internally;
- empty input produces an empty result with the usual schema.

Nothing else in the library imports this package.
"""

import sys

from pyspark import cloudpickle

# Pickle task functions by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
