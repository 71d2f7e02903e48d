"""Operators that turn a text corpus into training data for language models.

Documents are rows with an integer `doc_id` and a `text` column. Every operator processes the full text and treats null
as an empty string. Nothing else in the library imports this subpackage.
"""

import sys

from pyspark import cloudpickle

# Pickle task functions by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
