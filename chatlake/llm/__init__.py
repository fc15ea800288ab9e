"""Operators that turn web pages, documents and conversations into training data for language models.

Nothing else in the library imports this package. Its Python functions are pickled by value and shipped
with each task, so executors need NumPy, PyArrow, xxhash and tiktoken installed, but not this library.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
