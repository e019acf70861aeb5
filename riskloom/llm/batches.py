"""Utilities for applying NumPy functions to a DataFrame in size-bounded Arrow batches."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from riskloom.llm.columns import passthrough_columns
from riskloom.sources.shipping import ship_library

BATCH_BYTES = 2 * 2**20
TOKEN_DTYPE = np.dtype("<u4")


class Ragged(NamedTuple):
    """A ragged array: row ``i`` is ``values[offsets[i]:offsets[i + 1]]``, and ``offsets[0]`` is 0."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of_lengths(
        cls, values: np.ndarray, lengths: Sequence[int] | np.ndarray
    ) -> "Ragged":
        return cls(values, np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)]))

    @classmethod
    def of_binary(cls, column: pa.Array, dtype: np.dtype | type = np.uint8) -> "Ragged":
        """Create a view of a string or binary column. The column must not contain nulls."""
        column = column.cast(pa.large_binary())
        _, offsets, data = column.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
        values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]].view(
            dtype
        )
        return cls(values, (offsets - offsets[0]) // values.itemsize)

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    def rows(self) -> Iterator[np.ndarray]:
        return (
            self.values[start:stop] for start, stop in pairwise(self.offsets.tolist())
        )

    def row_numbers(self) -> np.ndarray:
        """Return the row index of each value."""
        return np.repeat(np.arange(len(self.offsets) - 1), self.lengths)

    def take(self, indices: np.ndarray) -> "Ragged":
        selected = pa.LargeListArray.from_arrays(self.offsets, self.values).take(
            indices
        )
        return Ragged(selected.values.to_numpy(), selected.offsets.to_numpy())

    def followed_by(self, other: "Ragged") -> "Ragged":
        offsets = np.concatenate([self.offsets, other.offsets[1:] + len(self.values)])
        return Ragged(np.concatenate([self.values, other.values]), offsets)

    def joined(self, row_offsets: np.ndarray) -> "Ragged":
        """Concatenate the rows between each pair of consecutive ``row_offsets`` into a single row."""
        return Ragged(self.values, self.offsets[row_offsets])

    def ending_with(self, value: int) -> "Ragged":
        return Ragged.of_lengths(
            np.insert(self.values, self.offsets[1:], value), self.lengths + 1
        )

    def to_binary(self) -> pa.Array:
        offsets = self.offsets.astype(np.int64) * self.values.itemsize
        buffers = [
            None,
            pa.py_buffer(offsets),
            pa.py_buffer(np.ascontiguousarray(self.values)),
        ]
        return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def chunk_ranges_by_size(sizes: np.ndarray, limit: int) -> Iterator[tuple[int, int]]:
    """Split items into consecutive ``(start, stop)`` ranges, each exceeding ``limit`` by at most its last item."""
    chunk_ids = (np.cumsum(sizes, dtype=np.int64) - sizes) // limit
    return pairwise(
        [*np.flatnonzero(np.diff(chunk_ids, prepend=-1)).tolist(), len(sizes)]
    )


def split_batches_by_size(
    batches: Iterable[pa.RecordBatch], n_inputs: int, limit: int
) -> Iterator[pa.RecordBatch]:
    """Split batches so that their last ``n_inputs`` columns total roughly ``limit`` bytes or less."""
    for batch in batches:
        sizes = sum(
            pc.binary_length(column).fill_null(0).to_numpy()
            for column in batch.columns[-n_inputs:]
        )
        for start, stop in chunk_ranges_by_size(sizes, limit):
            yield batch.slice(start, stop - start)


def map_arrow_columns(
    df: DataFrame,
    inputs: Sequence[Column],
    batch_fn: Callable[..., Iterable],
    schema: str,
    keep: Iterable[str],
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Return the ``keep`` columns and the computed ``schema`` columns, one row per input row, without a shuffle.

    ``batch_fn`` receives one Arrow array per string or binary input and returns one sequence per result column.
    """
    ship_library(df.sparkSession)
    result_schema = StructType.fromDDL(schema)
    arrow_types = to_arrow_schema(result_schema).types
    passthrough = passthrough_columns(keep, result_schema.names)
    input_df = df.select(
        *passthrough, *(column.alias(f"_input_{i}") for i, column in enumerate(inputs))
    )
    n_passthrough = len(passthrough)
    n_inputs = len(inputs)
    output_schema = StructType(
        [*input_df.schema.fields[:n_passthrough], *result_schema.fields]
    )

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_size(batches, n_inputs, batch_bytes):
            results = zip(
                batch_fn(*batch.columns[n_passthrough:]), arrow_types, strict=True
            )
            columns = [
                *batch.columns[:n_passthrough],
                *(pa.array(values, dtype) for values, dtype in results),
            ]
            yield pa.RecordBatch.from_arrays(columns, output_schema.names)

    return input_df.toDF(
        *(f"_{i}" for i in range(n_passthrough + n_inputs))
    ).mapInArrow(map_batches, output_schema)
