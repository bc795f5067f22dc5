"""Operators that prepare a text corpus for training language models.

They take a DataFrame of documents with at least ``doc_id`` and ``text``. Nothing else in the
library imports this package.
"""

import sys

from pyspark import cloudpickle

# Serialize this package's code with each task so it doesn't need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
