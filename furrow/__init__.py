"""Spark jobs and operators for measuring how regional panel data change between two periods."""

import sys

from pyspark import cloudpickle

from furrow.scope import Scope

__all__ = ["Scope"]
__version__ = "0.3.0"

# Pickle this package by value so it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
