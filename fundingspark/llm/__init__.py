"""Preparation of text corpora for language-model training.

One module per operator; ``jobs`` applies each of them to the tables of a data folder.  Functions
that run inside tasks are sent with their code, so executors need no copy of this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
