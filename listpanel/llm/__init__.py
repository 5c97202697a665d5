"""Operators that prepare text and embeddings for training language models.

Nothing else in the library imports this subpackage. Document operators read the ``doc_id``
(integer) and ``text`` columns. They preserve all other columns, and an output column replaces an
input column of the same name.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so that executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
