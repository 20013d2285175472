"""DataFrame-to-DataFrame operators: dedup, joins, fills, window features, quality checks, scaling, splits, outliers,
supervised samples, and models of whole series. Those that built-in expressions can state are built from them."""

import sys

from pyspark import cloudpickle

# Functions for executors travel with their code, so that executors need not have this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
