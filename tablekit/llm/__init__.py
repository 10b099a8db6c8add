"""Operators that prepare a text corpus for training language models.

Each module holds one operator with a general DataFrame interface; the
query functions over a folder of corpus tables are in `queries`.
"""

import sys

from pyspark import cloudpickle

# The functions that run on executors travel with their code, so the package
# need not be installed there.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
