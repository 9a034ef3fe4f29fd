"""Sending objects of this package's classes to tasks on executors that lack the package."""

from __future__ import annotations

from pyspark import Broadcast, cloudpickle
from pyspark.sql import SparkSession


def shared_object(spark: SparkSession, value: object) -> Broadcast:
    """``value`` for every task, which gets it back by ``pickle.loads(shared.value)``.

    The classes travel along if their module was given to ``ship_to_workers`` before.
    """
    return spark.sparkContext.broadcast(cloudpickle.dumps(value))
