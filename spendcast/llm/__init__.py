"""Text corpus preprocessing for language model training. Nothing else in the library depends on this package.

Helpers that run inside tasks are pickled by value, so executors do not need the library installed.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
