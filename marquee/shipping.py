"""Ship Python task code and objects to executors by value.

Python functions that run inside tasks (pandas UDFs, ``mapInPandas`` and
state functions) are pickled by value so executors need no installed copy
of this package.
"""

from __future__ import annotations

import sys

from pyspark import Broadcast, cloudpickle
from pyspark.sql import SparkSession


def by_value(module_name: str) -> None:
    cloudpickle.register_pickle_by_value(sys.modules[module_name])


class _Whole:
    """Stands for ``value`` in a pickle that brings the value's classes along."""

    def __init__(self, value):
        self.value = value

    def __reduce__(self):
        return cloudpickle.loads, (cloudpickle.dumps(self.value),)


def share(spark: SparkSession, value) -> Broadcast:
    """Broadcast an object of this package's own classes.

    A plain broadcast names an object's class by its module, which executors can't
    import.  Inside tasks, ``.value`` is the object.
    """
    return spark.sparkContext.broadcast(_Whole(value))
