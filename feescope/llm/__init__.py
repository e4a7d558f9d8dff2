"""Text corpus preprocessing for language model training.

``articles`` extracts text from pages, ``urls``, ``licenses`` and ``quality`` evaluate documents, ``simhash``
and ``embeddings`` detect near-duplicates, ``pii`` replaces personal data, ``chats`` renders conversations,
and ``pieces`` and ``packing`` convert text to token ids. ``jobs`` runs each on a directory of tables.
"""

import sys

from pyspark import cloudpickle

# Pickle Python worker code by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
