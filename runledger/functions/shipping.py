"""Making the package's Python task code available to executors."""

from __future__ import annotations

from types import ModuleType

from pyspark import cloudpickle


def ship_to_workers(module: ModuleType) -> None:
    """Serialise ``module``'s functions with the tasks instead of importing them there.

    Python workers then need only pandas and PySpark, not this package, so a
    job runs on executors where the package is not installed.
    """
    cloudpickle.register_pickle_by_value(module)
