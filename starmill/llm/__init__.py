"""Text corpus preprocessing for language model training.

Operators take a DataFrame of documents with an integer ``doc_id`` and a ``text`` column. In all of
them, null text is treated as an empty string, rows with a null id are excluded, extra columns are
ignored regardless of name, and empty input produces empty output. Each operator documents how it
handles ties and duplicate ids.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
