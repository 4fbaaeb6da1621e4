"""Operators that prepare a text corpus for training language models.

Each module implements one operator, which takes and returns DataFrames; ``queries`` applies them to
the tables in a directory. The rest of the library doesn't depend on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle task functions by value so that executors don't need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
