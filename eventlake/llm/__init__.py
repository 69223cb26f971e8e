"""Training-data operators: from raw pages, chats and documents to packed token sequences.

Each module holds one operator with its own general interface; ``queries`` has
the ``(spark, root)`` entry points that apply them to whole stored tables.
"""

import sys

from pyspark import cloudpickle

# Functions that run in tasks travel with their code, so executors need no copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
