"""Operators that prepare a text corpus for training a language model.

Nothing else in the library imports this package. Its executor-side functions are pickled by value,
so executors need its third-party dependencies but not the package itself.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
