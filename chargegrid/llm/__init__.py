"""Operators that prepare a text corpus for training language models.

Each takes DataFrames and returns a DataFrame; ``queries`` applies them to a data folder. The rest of the library does
not depend on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle task functions by value, so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
