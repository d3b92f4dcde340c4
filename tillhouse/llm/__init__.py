"""Operators that prepare a text corpus for training language models.

Each takes a DataFrame of documents with a `text` column, plus a `doc_id` if it needs to identify them.
Null text is treated as empty. IDs may be null or duplicated, as results are never joined back by ID.
Operators that add a column overwrite any existing column of that name and leave the others unchanged.
"""

import sys

from pyspark import cloudpickle

# Serialize this package's code with each task, so executors only need its dependencies installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
