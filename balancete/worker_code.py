"""Shipping of Python code that runs inside Spark tasks.

Functions handed to ``mapInPandas`` or ``foreachBatch`` are pickled by
reference to their module, which executors must then be able to import. A
module that registers here is pickled by value instead, so jobs also run when
the package is only on the driver's path.
"""

from __future__ import annotations

import sys

from pyspark import cloudpickle


def ship_by_value(module_name: str) -> None:
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
