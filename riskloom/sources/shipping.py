"""Distribute this library to executors so their Python workers can import it."""

import io
import weakref
import zipfile
from collections.abc import Iterator
from importlib.resources import files
from importlib.resources.abc import Traversable

from pyspark import SparkContext
from pyspark.sql import SparkSession

from riskloom.sources.workspace import new_workspace

_SHIPPED_CONTEXTS: weakref.WeakSet[SparkContext] = weakref.WeakSet()


def ship_library(spark: SparkSession) -> None:
    """Zip the library source and distribute it to current and future executors, once per application."""
    if spark.sparkContext in _SHIPPED_CONTEXTS:
        return
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(zip_buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for name, source in _iter_source_files(files("riskloom"), "riskloom"):
            archive.writestr(name, source)

    staging_dir = new_workspace(spark, "library")
    zip_location = staging_dir / f"{staging_dir.name}.zip"
    zip_location.write_bytes(zip_buffer.getvalue())
    spark.sparkContext.addPyFile(zip_location.uri())
    _SHIPPED_CONTEXTS.add(spark.sparkContext)


def _iter_source_files(
    package_dir: Traversable, prefix: str
) -> Iterator[tuple[str, bytes]]:
    for entry in package_dir.iterdir():
        if entry.is_dir():
            yield from _iter_source_files(entry, f"{prefix}/{entry.name}")
        elif entry.name.endswith(".py"):
            yield f"{prefix}/{entry.name}", entry.read_bytes()
