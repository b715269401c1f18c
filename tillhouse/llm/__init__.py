"""Operators that prepare a text corpus for training a language model.

Nothing else in the library depends on this package. ``jobs`` binds each operator to its table.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so executors need the third-party packages but not this library.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
