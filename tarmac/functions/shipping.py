"""Ship Python task code to executors with the task itself.

Functions that run inside Spark tasks (mapInPandas, applyInPandasWithState)
are pickled by value, so executors need only pandas and PyArrow, not an
installed copy of this package.
"""

from __future__ import annotations

import sys

from pyspark import cloudpickle


def ship_by_value(module_name: str) -> None:
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
