"""Compact or split a stored table's files to reach a target file count."""

from dataclasses import dataclass
from typing import Any, NamedTuple

from riskloom.sources.files import Location
from riskloom.sources.tables import read_table, write_table


@dataclass(frozen=True)
class FileSizing:
    """Target rows per file and maximum file count. Raise both defaults for tables beyond a few million rows."""

    rows_per_file: int = 10_000
    most_files: int = 200


class CompactionResult(NamedTuple):
    """Compaction outcome: ``action`` is ``merge``, ``split`` or ``keep``, and ``table`` is the resulting location."""

    files_before: int
    target_files: int
    action: str
    table: Location


def compact_table(
    source: Location,
    target: Location,
    sizing: FileSizing = FileSizing(),
    **options: Any,
) -> CompactionResult:
    """Repartition a table evenly into ``target`` if it has over twice or under half the target file count.

    The source is never modified. ``options`` are passed to its reader.
    """
    df = read_table(source, **options)
    num_files = sum(1 for _ in source.data_files())
    target_files = min(max(df.count() // sizing.rows_per_file, 1), sizing.most_files)
    if target_files // 2 <= num_files <= 2 * target_files:
        return CompactionResult(num_files, target_files, "keep", source)
    write_table(df.repartition(target_files), target)
    return CompactionResult(
        num_files,
        target_files,
        "merge" if num_files > target_files else "split",
        target,
    )
