"""Operators that turn a table of documents into training data for language models.

Documents have a ``doc_id`` and a ``text``. Nothing else in the library depends on this subpackage.
"""

import sys

from pyspark import cloudpickle

# Pickle this subpackage by value so that executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
