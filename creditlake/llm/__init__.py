"""Operators and jobs that prepare a text corpus for language-model training.

Functions that run in tasks travel with their code, so executors need no copy of
this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
