"""Byte-level byte-pair encoding (BPE) and decoding using a merge rank table.

The distinct pre-tokenized pieces of a batch are bucketed by length, and each bucket is stored as a padded
matrix of token ids. Each iteration merges the leftmost lowest-ranked pair in every row, compacts the
matrix, and removes the rows that have no remaining merges.
"""

import base64
import heapq
from collections.abc import Iterable, Iterator, Mapping
from functools import cached_property
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, lit

from riskloom.llm.batches import TOKEN_DTYPE, Ragged, map_arrow_columns
from riskloom.llm.columns import quoted_col, text_or_empty
from riskloom.llm.tokenizing import ENCODING_BATCH_BYTES, FragmentEncoder

SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Sentinel used both as matrix padding and as the rank of a pair that cannot be merged.
_NO_MERGE_RANK = np.iinfo(np.int32).max
_BUCKET_WIDTHS = (4, 8, 12, 16, 24, 32, 64, 128, 256, 512)


def encode_texts(
    docs: DataFrame,
    codec: "BytePairCodec",
    keep: Iterable[str] = ("doc_id",),
    round_trip: bool = False,
    text_column: str = "text",
) -> DataFrame:
    """Tokenize each row, returning the ``keep`` columns, ``n_tokens`` and ``ids``. Null or empty text yields no ids.

    ``round_trip`` adds the same ``decoded`` column as ``decode_ids``, avoiding a second Python worker per task.
    """
    broadcast_codec = docs.sparkSession.sparkContext.broadcast(codec)

    def encode_batch(texts: pa.Array) -> Iterator:
        ids = broadcast_codec.value.encode(texts)
        yield from (ids.lengths, ids.to_binary())
        if round_trip:
            yield broadcast_codec.value.decode(ids).to_binary()

    schema = "n_tokens long, ids binary" + (", decoded binary" if round_trip else "")
    return map_arrow_columns(
        docs,
        [text_or_empty(text_column)],
        encode_batch,
        schema,
        keep,
        ENCODING_BATCH_BYTES,
    )


def decode_ids(
    df: DataFrame,
    codec: "BytePairCodec",
    keep: Iterable[str] = ("doc_id",),
    ids_column: str = "ids",
) -> DataFrame:
    """Return the ``keep`` columns and ``decoded`` bytes. Null ids yield empty bytes; an unknown id fails the job."""
    broadcast_codec = df.sparkSession.sparkContext.broadcast(codec)

    def decode_batch(ids: pa.Array) -> tuple:
        return (
            broadcast_codec.value.decode(
                Ragged.of_binary(ids, TOKEN_DTYPE)
            ).to_binary(),
        )

    return map_arrow_columns(
        df,
        [coalesce(quoted_col(ids_column), lit(b""))],
        decode_batch,
        "decoded binary",
        keep,
    )


class BytePairCodec:
    """A BPE tokenizer defined by merge ranks, which are also the token ids, and a pre-tokenization regex."""

    def __init__(self, ranks: Mapping[bytes, int], pattern: str = SPLIT_PATTERN):
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError(
                "a byte-level vocabulary needs a rank for each of the 256 bytes"
            )
        self.ranks = dict(ranks)
        self.pattern = pattern

    @classmethod
    def from_file(
        cls, path: str | Path, pattern: str = SPLIT_PATTERN
    ) -> "BytePairCodec":
        """Load a vocabulary file with one Base64-encoded token and its rank per line."""
        lines = (line.split() for line in Path(path).read_bytes().splitlines() if line)
        return cls(
            {base64.b64decode(token): int(rank) for token, rank in lines}, pattern
        )

    def __reduce__(self) -> tuple:
        return type(self), (self.ranks, self.pattern)

    def encode(self, texts: pa.Array) -> Ragged:
        """Encode each text as token ids. Only the default pattern is known to split at every fragment boundary."""
        return (
            self._by_fragment(texts)
            if self.pattern == SPLIT_PATTERN
            else self._encode_each(texts.to_pylist())
        )

    def decode(self, ids: Ragged) -> Ragged:
        """Decode each row of token ids to bytes."""
        token_bytes = self._spellings.take(ids.values)
        if token_bytes.null_count:
            raise IndexError("an id is not in the vocabulary")
        return Ragged.of_binary(token_bytes).joined(ids.offsets)

    @cached_property
    def _by_fragment(self) -> FragmentEncoder:
        return FragmentEncoder(self._encode_each)

    @cached_property
    def _spellings(self) -> pa.Array:
        id_to_token = {rank: token for token, rank in self.ranks.items()}
        return pa.array(
            map(id_to_token.get, range(max(id_to_token) + 1)), pa.large_binary()
        )

    @cached_property
    def _byte_ids(self) -> np.ndarray:
        return np.array([self.ranks[bytes([byte])] for byte in range(256)], np.int32)

    @cached_property
    def _pairs(self) -> "_PairTable":
        return _PairTable(self.ranks)

    def _encode_each(self, texts: list[str]) -> Ragged:
        matches = list(map(regex.compile(self.pattern).findall, texts))
        pieces = (
            pa.array(chain.from_iterable(matches), pa.large_string())
            .cast(pa.large_binary())
            .dictionary_encode()
        )
        text_offsets = np.cumsum([0, *map(len, matches)])
        return (
            self._encode_pieces(pieces.dictionary)
            .take(pieces.indices.to_numpy())
            .joined(text_offsets)
        )

    def _encode_pieces(self, pieces: pa.Array) -> Ragged:
        """Encode each piece, writing its token ids at its byte offset and dropping unused positions at the end."""
        raw = Ragged.of_binary(pieces)
        piece_bytes = pieces.to_pylist()
        starts, lengths = raw.offsets[:-1], raw.lengths
        ids = np.full(len(raw.values), _NO_MERGE_RANK, np.int32)
        piece_ranks = np.array(
            [self.ranks.get(piece, _NO_MERGE_RANK) for piece in piece_bytes], np.int32
        )
        ids[starts[piece_ranks != _NO_MERGE_RANK]] = piece_ranks[
            piece_ranks != _NO_MERGE_RANK
        ]

        buckets = np.where(
            piece_ranks == _NO_MERGE_RANK, np.searchsorted(_BUCKET_WIDTHS, lengths), -1
        )
        for bucket, width in enumerate(_BUCKET_WIDTHS):
            rows = np.flatnonzero(buckets == bucket)
            valid_mask = np.arange(width) < lengths[rows, None]
            positions = (starts[rows, None] + np.arange(width))[valid_mask]
            matrix = np.full(valid_mask.shape, _NO_MERGE_RANK, np.int32)
            matrix[valid_mask] = self._byte_ids[raw.values[positions]]
            ids[positions] = _merge_rows(matrix, self._pairs)[valid_mask]
        for row in np.flatnonzero(buckets == len(_BUCKET_WIDTHS)):
            merged = _merge_long_piece(piece_bytes[row], self.ranks)
            ids[starts[row] : starts[row] + len(merged)] = merged

        token_mask = ids != _NO_MERGE_RANK
        return Ragged.of_lengths(
            ids[token_mask].astype(TOKEN_DTYPE), token_mask
        ).joined(raw.offsets)


class _PairTable:
    """An open-addressing hash table mapping a pair of token ids to the rank of their concatenated bytes."""

    def __init__(self, ranks: Mapping[bytes, int]):
        merges = [
            (ranks[token[:split]] << 32 | ranks[token[split:]], rank)
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        ]
        keys, values = np.array(merges, np.int64).reshape(-1, 2).T
        self._bits = (4 * len(keys) + 1).bit_length()
        self._keys = np.full(1 << self._bits, -1, np.int64)
        self._ranks = np.full(1 << self._bits, _NO_MERGE_RANK, np.int32)
        slots = self._home(keys)
        while len(keys):
            is_empty = self._keys[slots] < 0
            self._keys[slots[is_empty]] = keys[is_empty]
            inserted = self._keys[slots] == keys
            self._ranks[slots[inserted]] = values[inserted]
            keys = keys[~inserted]
            values = values[~inserted]
            slots = (slots[~inserted] + 1) % len(self._keys)

    def rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        keys = (left.astype(np.int64) << 32 | right).ravel()
        slots = self._home(keys)
        pending = np.arange(len(keys))
        while len(pending):
            probed_keys = self._keys[slots[pending]]
            pending = pending[(probed_keys >= 0) & (probed_keys != keys[pending])]
            slots[pending] = (slots[pending] + 1) % len(self._keys)
        return self._ranks[slots].reshape(left.shape)

    def _home(self, keys: np.ndarray) -> np.ndarray:
        return (keys.astype(np.uint64) * 0x9E3779B97F4A7C15 >> 64 - self._bits).astype(
            np.int64
        )


def _merge_rows(matrix: np.ndarray, pair_table: _PairTable) -> np.ndarray:
    """Apply all BPE merges to every row. A padding column on each side ensures that every pair has two neighbours."""
    result = np.full_like(matrix, _NO_MERGE_RANK)
    row_ids = np.arange(len(matrix))
    ids = np.pad(matrix, ((0, 0), (1, 1)), constant_values=_NO_MERGE_RANK)
    ranks = pair_table.rank(ids[:, :-1], ids[:, 1:])
    while len(row_ids):
        pos = ranks.argmin(axis=1)
        merged = ranks[np.arange(len(pos)), pos]
        active = merged != _NO_MERGE_RANK
        result[row_ids[~active], : ids.shape[1] - 2] = ids[~active, 1:-1]
        row_ids = row_ids[active]
        ids = ids[active]
        ranks = ranks[active]
        pos = pos[active]
        merged = merged[active]

        prefix_mask = np.arange(ranks.shape[1]) < pos[:, None]
        ids = np.where(prefix_mask, ids[:, :-1], ids[:, 1:])
        ranks = np.where(prefix_mask[:, :-1], ranks[:, :-1], ranks[:, 1:])
        rows = np.arange(len(pos))
        ids[rows, pos] = merged
        ranks[rows, pos - 1] = pair_table.rank(ids[rows, pos - 1], merged)
        ranks[rows, pos] = pair_table.rank(merged, ids[rows, pos + 1])
    return result


def _merge_long_piece(piece: bytes, ranks: Mapping[bytes, int]) -> list[int]:
    """Apply merges in the same order as ``_merge_rows``, using a heap to avoid a cost quadratic in piece length."""
    size = len(piece)
    end_by_start = {start: start + 1 for start in range(size)}
    start_by_end = {end: start for start, end in end_by_start.items()}
    heap: list[tuple[int, int, int]] = []

    def push_candidate(split: int) -> None:
        if (
            0 < split < size
            and (rank := ranks.get(piece[start_by_end[split] : end_by_start[split]]))
            is not None
        ):
            heapq.heappush(heap, (rank, start_by_end[split], end_by_start[split]))

    for split in range(size):
        push_candidate(split)
    while heap:
        _, start, end = heapq.heappop(heap)
        if start in end_by_start and end_by_start.get(end_by_start[start]) == end:
            del end_by_start[end_by_start[start]]
            end_by_start[start], start_by_end[end] = end, start
            push_candidate(start)
            push_candidate(end)
    return [ranks[piece[start:end]] for start, end in end_by_start.items()]
