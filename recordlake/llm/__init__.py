"""Operators that turn a raw corpus into training data for language models.

A corpus is a DataFrame with an integer ``doc_id`` and a ``text`` column. Other columns may have any name: reports
ignore them, and filters pass them through unchanged. Nothing else in the library depends on this subpackage.
"""

import sys

from pyspark import cloudpickle

# Pickle this subpackage by value so it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
