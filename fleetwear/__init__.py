"""Spark jobs that identify which computers in a fleet need replacement.

The jobs live in :mod:`fleetwear.plans` (batch) and :mod:`fleetwear.streaming`. They are built
from the DataFrame operators in :mod:`fleetwear.operators` and :mod:`fleetwear.learning`.
"""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle the helpers that run in Python workers by value, so the package does not
# have to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
