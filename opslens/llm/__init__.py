"""Text corpus preprocessing for language model training.

The operators take a DataFrame of documents with the columns ``doc_id`` and ``text`` (plus
``source`` or ``lang`` where documented). A *word* is a run of characters other than space, tab,
line feed, vertical tab, form feed and carriage return. Null text is treated as empty unless
documented otherwise, texts are always read in full, and empty input produces an empty result.

Nothing else in the library imports this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so it ships with tasks and need not be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
