"""Preparing text for language-model training: scoring, filtering, de-duplicating, encoding, packing."""

import sys

from pyspark import cloudpickle

# Ship this package's functions by value, so executors need no installed copy.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
