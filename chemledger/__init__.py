"""Spark jobs for campaigns of molecular calculations.

The jobs turn molecule lists into calculation requests, merge the calculation service's results
into a two-table store, and screen, summarise, model and export the stored data.
"""

import sys

from pyspark import cloudpickle

# Pickle the NumPy kernels by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
