"""Price elasticity estimation and what-if analysis on Spark."""

import sys

from pyspark import cloudpickle

from pricelever.settings import Columns, Settings

__all__ = ["Columns", "Settings"]

# Pickle the NumPy helpers by value so that this package does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
