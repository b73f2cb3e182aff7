"""Text corpus preprocessing for language model training.

Filtering: ``urls``, ``language``, ``quality``, ``toxicity`` and ``licenses``. Deduplication and
decontamination: ``simhash`` and ``contamination``. Search and auditing: ``top_k`` and ``divergence``.
Training data preparation: ``infilling``, ``packing``, ``chat`` and ``sharding``. ``queries`` applies
them to a directory of tables. Nothing else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value, so executors only need its third-party dependencies installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
