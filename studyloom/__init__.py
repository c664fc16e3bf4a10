"""Clinical-study data integration and reporting on Apache Spark."""

import sys

from pyspark import cloudpickle

from studyloom.session import build_session
from studyloom.settings import Settings

__all__ = ["Settings", "build_session"]

# Pickle task-side Python code by value, so the package does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
