"""Text preprocessing operators for language model training.

A *corpus* is a DataFrame with an integer ``doc_id`` and a string ``text``. Both may contain nulls or duplicates,
and additional columns are allowed. Nothing else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so its code ships with each task and need not be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
