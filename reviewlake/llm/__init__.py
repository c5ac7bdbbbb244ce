"""Operators for preparing text corpora for language-model training.

Functions of this package that run in Python workers are sent to them whole,
so the executors need not have the package installed.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
