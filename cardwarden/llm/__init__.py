"""Text corpus preparation for language model training.

Documents are rows with an integer ``doc_id`` and a ``text``. The rest of the library doesn't
depend on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors don't need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
