"""Text preprocessing for LLM training: filtering, deduplication, tokenization and packing.

Operators take DataFrames and, unless documented otherwise, read only the ``doc_id`` and ``text``
columns. :mod:`closebook.llm.queries` applies each operator to a directory of tables.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so this package does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
