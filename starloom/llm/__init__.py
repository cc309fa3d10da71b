"""Operators that turn raw documents into training data for language models.

Documents are rows with an integer ``doc_id`` and a ``text``. Some operators also need a ``lang`` or a ``source``.
Nothing else in the library depends on this subpackage.
"""

import sys

from pyspark import cloudpickle

# Pickle these modules by value so that executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
