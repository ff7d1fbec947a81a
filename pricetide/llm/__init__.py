"""Operators that turn web text, pages and embeddings into training data."""

import sys

from pyspark import cloudpickle

# Functions of this package travel inside the tasks: executors need no copy of it.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
