"""Document fingerprints for diffing versions, using invertible Bloom lookup tables (IBLTs) of paragraph digests.

Each digest is inserted into three cells, each storing a count, a sum of digests and a sum of checksums.
Subtracting two fingerprints cancels their shared digests. The difference is decoded by peeling: a digest is
recovered from a pure cell (one holding a single digest) and removed from all its cells, until the table is
empty. If peeling stalls, the difference exceeds the table's capacity and is retried at twice the size.
"""

import base64
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from xxhash import xxh3_64_intdigest

from riskloom.llm.batches import Ragged, map_arrow_columns
from riskloom.llm.columns import text_or_empty
from riskloom.llm.hashing import label_occurrences, splitmix64

_NUM_TABLES = 3
_CELL_DTYPE = np.dtype([("sum", "<u8"), ("check", "<u4"), ("count", "<i4")])
_DIFF_SCHEMA = "likeness double, removed array<long>, added array<long>"


@dataclass(frozen=True)
class SketchConfig:
    """Fingerprint settings. Three tables of ``width`` cells can decode about ``2 * width`` differences.

    A paragraph is a non-blank line with surrounding whitespace stripped. Paragraphs longer than
    ``paragraph_bytes`` are hashed per sentence, so that unchanged sentences still match after an edit.
    """

    width: int = 12
    paragraph_bytes: int = 200

    def paragraphs(self, text: bytes) -> list[bytes]:
        segments = []
        for line in filter(None, map(bytes.strip, text.split(b"\n"))):
            if len(line) > self.paragraph_bytes:
                segments += (
                    line.replace(b". ", b".\n")
                    .replace(b"! ", b"!\n")
                    .replace(b"? ", b"?\n")
                    .split(b"\n")
                )
            else:
                segments.append(line)
        return segments

    def digests(self, texts: pa.Array) -> Ragged:
        """Return each text's paragraph digests in order. Each occurrence of a paragraph gets a distinct digest."""
        hashed = (
            map(xxh3_64_intdigest, self.paragraphs(text))
            for text in texts.cast("large_binary").to_pylist()
        )
        rows = [
            label_occurrences(np.fromiter(digests, np.uint64)) for digests in hashed
        ]
        return Ragged.of_lengths(np.concatenate(rows), list(map(len, rows)))


def fingerprint_documents(
    docs: DataFrame,
    version_columns: Sequence[str] = (),
    config: SketchConfig = SketchConfig(),
    keep: Iterable[str] = ("doc_id",),
    text_column: str = "text",
) -> DataFrame:
    """Return the ``keep`` columns and each text's ``fingerprint``, one row per input row, without a shuffle.

    Each of the ``version_columns`` is compared with ``text_column`` and returned as a struct of its own
    ``fingerprint``, the ``removed`` and ``added`` digests, the number of ``cells`` needed to decode them, and
    ``likeness``, the Jaccard similarity of the paragraphs. Null, empty or blank text has no paragraphs,
    and two such texts have a similarity of 1. Fingerprint size is independent of text length.
    """

    def fingerprint_batch(texts: pa.Array, *versions: pa.Array) -> list:
        old_digests = config.digests(texts)
        old_cells = _build_sketch(old_digests, config.width)
        results = [_serialize_sketches(old_cells)]
        for new_digests in map(config.digests, versions):
            new_cells = _build_sketch(new_digests, config.width)
            diff, n_cells = _reconcile(
                old_digests, new_digests, _subtract_sketches(old_cells, new_cells)
            )
            fields = [
                _serialize_sketches(new_cells),
                *diff.summary(old_digests.lengths),
                pa.array(n_cells, pa.int32()),
            ]
            results.append(
                pa.StructArray.from_arrays(
                    fields, ["fingerprint", "likeness", "removed", "added", "cells"]
                )
            )
        return results

    diff_fields = (
        f"`{name}` struct<fingerprint string, {_DIFF_SCHEMA}, cells int>"
        for name in version_columns
    )
    inputs = [text_or_empty(name) for name in (text_column, *version_columns)]
    return map_arrow_columns(
        docs,
        inputs,
        fingerprint_batch,
        ", ".join(["fingerprint string", *diff_fields]),
        keep,
    )


def compare_fingerprints(
    df: DataFrame,
    old_col: str,
    new_col: str,
    config: SketchConfig = SketchConfig(),
    keep: Iterable[str] = ("doc_id",),
) -> DataFrame:
    """Diff two stored fingerprints, returning the ``keep`` columns, ``likeness``, ``removed`` and ``added``.

    All three results are null when the difference is too large to decode; run ``fingerprint_documents`` on
    the original texts for those rows. A null fingerprint represents an empty text.
    """

    def compare_batch(*columns: pa.Array) -> list[pa.Array]:
        n_cells = _NUM_TABLES * config.width
        buffers = (
            b"".join(
                base64.b64decode(value) or bytes(n_cells * _CELL_DTYPE.itemsize)
                for value in column.to_pylist()
            )
            for column in columns
        )
        old_cells, new_cells = (
            np.frombuffer(data, _CELL_DTYPE).reshape(len(columns[0]), n_cells)
            for data in buffers
        )
        diff, is_decoded = _peel_sketches(_subtract_sketches(old_cells, new_cells))
        indices = pa.array(np.arange(len(is_decoded)), mask=~is_decoded)
        return [
            values.take(indices)
            for values in diff.summary(old_cells["count"].sum(axis=1) // _NUM_TABLES)
        ]

    return map_arrow_columns(
        df,
        [text_or_empty(old_col), text_or_empty(new_col)],
        compare_batch,
        _DIFF_SCHEMA,
        keep,
    )


class _Entries(NamedTuple):
    """Digests with their row indices and signs: 1 for the old version, -1 for the new version."""

    rows: np.ndarray
    digests: np.ndarray
    signs: np.ndarray

    @classmethod
    def together(cls, parts: Iterable["_Entries"]) -> "_Entries":
        return cls(*map(np.concatenate, zip(*parts, strict=True)))

    def at(self, indexer: np.ndarray) -> "_Entries":
        return _Entries(*(column[indexer] for column in self))

    def summary(self, old_sizes: np.ndarray) -> list[pa.Array]:
        """Return each row's Jaccard similarity, removed digests and added digests."""
        sorted_entries = self.at(np.argsort(self.rows, kind="stable"))
        sides = [sorted_entries.at(sorted_entries.signs == sign) for sign in (1, -1)]
        removed, added = (
            Ragged.of_lengths(
                side.digests.view(np.int64),
                np.bincount(side.rows, minlength=len(old_sizes)),
            )
            for side in sides
        )
        jaccard = 1 - (removed.lengths + added.lengths) / np.maximum(
            old_sizes + added.lengths, 1
        )
        return [
            pa.array(jaccard),
            *(
                pa.ListArray.from_arrays(side.offsets, side.values)
                for side in (removed, added)
            ),
        ]


def _build_sketch(digests: Ragged, width: int) -> np.ndarray:
    cells = np.zeros((len(digests.lengths), _NUM_TABLES * width), _CELL_DTYPE)
    _insert_entries(
        cells,
        _Entries(
            digests.row_numbers(),
            digests.values,
            np.ones(len(digests.values), np.int32),
        ),
    )
    return cells


def _insert_entries(cells: np.ndarray, entries: _Entries) -> None:
    rows, digests, signs = entries
    width = cells.shape[1] // _NUM_TABLES
    deltas = {
        "sum": digests * signs.astype("u8"),
        "check": _checksums(digests) * signs.astype("u4"),
        "count": signs,
    }
    for table in range(_NUM_TABLES):
        cell_indices = (rows * _NUM_TABLES + table) * width + (
            splitmix64(digests, table) % width
        ).astype(np.int64)
        for field, delta in deltas.items():
            np.add.at(cells.ravel()[field], cell_indices, delta)


def _checksums(digests: np.ndarray) -> np.ndarray:
    return splitmix64(digests, _NUM_TABLES).astype(np.uint32)


def _subtract_sketches(old: np.ndarray, new: np.ndarray) -> np.ndarray:
    difference = old.copy()
    for field in _CELL_DTYPE.names:
        difference[field] -= new[field]
    return difference


def _peel_sketches(cells: np.ndarray) -> tuple[_Entries, np.ndarray]:
    """Peel all sketches in place. Return the entries of the fully decoded rows and a mask of those rows."""
    peeled = []
    for _ in range(cells.shape[1]):
        cell_indices = np.flatnonzero(np.abs(cells["count"]) == 1)
        candidates = cells.ravel()[cell_indices]
        signs = candidates["count"]
        entries = _Entries(
            cell_indices // cells.shape[1],
            candidates["sum"] * signs.astype("u8"),
            signs,
        )
        entries = entries.at(
            _checksums(entries.digests) * signs.astype("u4") == candidates["check"]
        )
        entries = entries.at(
            np.unique(entries.digests + splitmix64(entries.rows), return_index=True)[1]
        )
        peeled.append(entries)
        if not len(entries.rows):
            break
        _insert_entries(cells, entries._replace(signs=-entries.signs))
    is_decoded = ~cells.view(np.uint64).any(axis=1)
    entries = _Entries.together(peeled)
    return entries.at(is_decoded[entries.rows]), is_decoded


def _reconcile(
    old: Ragged, new: Ragged, difference: np.ndarray
) -> tuple[_Entries, np.ndarray]:
    """Return all differing digests and the number of cells needed to decode each row."""
    rows = np.arange(len(difference))
    n_cells = np.zeros(len(difference), np.int64)
    recovered = []
    while len(rows):
        entries, is_decoded = _peel_sketches(difference)
        recovered.append(entries._replace(rows=rows[entries.rows]))
        n_cells[rows] = difference.shape[1]
        rows = rows[~is_decoded]
        width = 2 * difference.shape[1] // _NUM_TABLES
        difference = _subtract_sketches(
            _build_sketch(old.take(rows), width), _build_sketch(new.take(rows), width)
        )
    return _Entries.together(recovered), n_cells


def _serialize_sketches(cells: np.ndarray) -> pa.Array:
    return pa.array([base64.b64encode(row.tobytes()) for row in cells], pa.string())
