"""Registry of built-in jobs, keyed by name."""

import inspect
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

from riskloom.queries import (
    cleaning,
    evaluation,
    features,
    monitoring,
    outliers,
    preparation,
    profiling,
    sampling,
    scoring,
    storage,
    streams,
    training,
)

Job = Callable[[SparkSession, str], DataFrame]

_MODULES = (
    profiling,
    cleaning,
    features,
    outliers,
    sampling,
    preparation,
    training,
    evaluation,
    scoring,
    streams,
    monitoring,
    storage,
)


def _discover_jobs(module: ModuleType) -> dict[str, Job]:
    """Return the public functions defined in ``module`` with the signature ``job(spark, data_dir) -> DataFrame``."""
    expected_annotations = {"spark": SparkSession, "data_dir": str, "return": DataFrame}
    functions = (
        member for member in vars(module).values() if inspect.isfunction(member)
    )
    public_functions = (
        fn
        for fn in functions
        if fn.__module__ == module.__name__ and not fn.__name__.startswith("_")
    )
    return {
        fn.__name__: fn
        for fn in public_functions
        if inspect.get_annotations(fn) == expected_annotations
    }


JOBS: dict[str, Job] = {
    name: job for module in _MODULES for name, job in _discover_jobs(module).items()
}
