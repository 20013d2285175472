"""Preparation of text corpora for language-model training. Nothing else in the package imports this subpackage."""

import sys

from pyspark import cloudpickle

# Functions for executors travel with their code, so that executors need not have this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
