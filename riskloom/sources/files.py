"""Small-file I/O and directory listing on any Hadoop-compatible file system."""

import hashlib
import json
import logging
from collections.abc import Iterator, Mapping
from typing import Any, NamedTuple

from pyspark.sql import SparkSession

log = logging.getLogger(__name__)


class FileInfo(NamedTuple):
    path: str
    size: int
    modified: int


class Location:
    """A file or directory on local disk, HDFS or an object store. Use ``location / "name"`` to build a child path."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")

    def __truediv__(self, name: str) -> "Location":
        return Location(self.spark, f"{self.path}/{name}")

    def __repr__(self) -> str:
        return self.path

    @property
    def name(self) -> str:
        return self.path.rpartition("/")[2]

    def hadoop(self):
        """Return the Hadoop ``FileSystem`` and ``Path`` for this location."""
        path = self.spark._jvm.org.apache.hadoop.fs.Path(self.path)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path

    def uri(self) -> str:
        """Return the fully qualified URI, including scheme and host, as Spark reports it."""
        fs, path = self.hadoop()
        return fs.makeQualified(path).toUri().toString().rstrip("/")

    def exists(self) -> bool:
        fs, path = self.hadoop()
        return fs.exists(path)

    def is_folder(self) -> bool:
        fs, path = self.hadoop()
        return fs.isDirectory(path)

    def require(self) -> "Location":
        """Return this location, or raise ``FileNotFoundError`` if it does not exist."""
        if not self.exists():
            raise FileNotFoundError(f"input not found: {self.path}")
        return self

    def size(self) -> int:
        """Return the total size in bytes, including subdirectories, or 0 if the path does not exist."""
        fs, path = self.hadoop()
        return fs.getContentSummary(path).getLength() if fs.exists(path) else 0

    def children(self) -> list[str]:
        """Return the sorted entry names in this directory, or an empty list if it does not exist."""
        fs, path = self.hadoop()
        if not fs.exists(path):
            return []
        return sorted(status.getPath().getName() for status in fs.listStatus(path))

    def data_files(self) -> Iterator[FileInfo]:
        """Recursively yield data files, skipping the hidden and marker files that Spark readers ignore."""
        fs, path = self.hadoop()
        for status in fs.listStatus(path):
            child = Location(self.spark, status.getPath().toString())
            if child.name.startswith(("_", ".")):
                continue
            if status.isDirectory():
                yield from child.data_files()
            else:
                yield FileInfo(
                    child.path, status.getLen(), status.getModificationTime()
                )

    def fingerprint(self) -> str:
        """Return a fingerprint that changes when a data file is added, removed or rewritten."""
        listing_json = json.dumps(sorted(self.require().data_files()))
        return f"{self.uri()}#{hashlib.sha256(listing_json.encode()).hexdigest()}"

    def move_into(self, target_dir: "Location") -> None:
        fs, path = self.hadoop()
        fs.mkdirs(target_dir.hadoop()[1])
        if not fs.rename(path, (target_dir / self.name).hadoop()[1]):
            raise OSError(f"could not move {self} into {target_dir}")

    def glob(self, pattern: str) -> list["Location"]:
        """Return the locations matching a relative glob, such as ``batch=*/part={1,2}``, sorted by path."""
        fs, path = (self / pattern).hadoop()
        paths = sorted(
            status.getPath().toString() for status in fs.globStatus(path) or []
        )
        return [Location(self.spark, path) for path in paths]

    def read_bytes(self) -> bytes:
        fs, path = self.hadoop()
        stream = fs.open(path)
        try:
            return bytes(stream.readAllBytes())
        finally:
            stream.close()

    def write_bytes(self, content: bytes) -> None:
        fs, path = self.hadoop()
        stream = fs.create(path, True)
        try:
            stream.write(content)
        finally:
            stream.close()

    def read_text(self) -> str:
        return self.read_bytes().decode()

    def write_text(self, text: str) -> None:
        self.write_bytes(text.encode())

    def read_json(self) -> Any:
        return json.loads(self.read_text())

    def write_json(self, document: Any) -> None:
        self.write_text(json.dumps(document, indent=2, ensure_ascii=False))


def write_metrics_report(
    output_dir: Location, name: str, metrics: Mapping[str, Any]
) -> None:
    """Log a job's metrics and write them to ``<name>.json`` in its output directory."""
    log.info("%s: %s", name, metrics)
    (output_dir / f"{name}.json").write_json(metrics)
