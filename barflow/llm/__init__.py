"""Operators that prepare large text corpora for training language models."""

import sys

from pyspark import cloudpickle

# Functions of this package travel to the executors with their code, which so need no copy of it.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
