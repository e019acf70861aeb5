"""Read and write a corpus as bit-packed token files that support random access during training.

A directory contains shards and a Parquet manifest that defines their order. The shard format is little-endian::

    blocks            token ids of ``bits`` bits each, ``block_tokens`` per block
    block offsets     int64, one per block plus an end offset
    document starts   int64 token offsets, one per document plus an end offset
    document ids      int64, followed by a null mask of one byte per document (1 if the id is null)
    trailer           bits, block_tokens, block count, document count and the magic bytes

Each task attempt writes to unique file names, and only attempts that Spark commits are listed in the
manifest. A lost executor can therefore only leave orphaned files, which readers ignore.
"""

import re
import struct
import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, spark_partition_id, xxhash64

from riskloom.llm.batches import (
    TOKEN_DTYPE,
    Ragged,
    split_batches_by_size,
    chunk_ranges_by_size,
)
from riskloom.llm.bit_packing import GROUP_SIZE, required_bits, pack_bits, unpack_bits
from riskloom.llm.columns import quoted_col, text_or_empty
from riskloom.llm.tokenizing import ENCODING_BATCH_BYTES, Vocabulary
from riskloom.sources.files import Location
from riskloom.sources.shipping import ship_library
from riskloom.sources.tables import read_table, save_parquet
from riskloom.sources.workspace import materialize

MANIFEST = "manifest.parquet"

_MAGIC = b"RLTOKEN1"
_TRAILER = struct.Struct("<IIQQ8s")
_INDEX_DTYPE = np.dtype("<i8")
_TOKENS_PER_READ = 2**20


@dataclass(frozen=True)
class ShardLayout:
    """The block size (the unit of random access) and the shard rollover threshold, both in tokens."""

    block_tokens: int = 4096
    shard_tokens: int = 2**27

    def __post_init__(self):
        if self.block_tokens <= 0 or self.block_tokens % GROUP_SIZE:
            raise ValueError(
                f"block_tokens must be a positive multiple of {GROUP_SIZE}"
            )


def write_token_files(
    docs: DataFrame,
    directory: Location,
    vocabulary: Vocabulary,
    end_id: int,
    layout: ShardLayout = ShardLayout(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Write each text's token ids followed by ``end_id``, in ascending document id order, and return the manifest.

    A null or empty text is stored as ``end_id`` alone. Null ids sort first. Rows that share an id, including
    exact duplicates, are all stored, ordered by text hash. A document is never split across shards. Empty
    input produces an empty manifest. Raises ``FileExistsError`` if ``directory`` already contains a manifest.
    """
    spark = docs.sparkSession
    if (directory / MANIFEST).exists():
        raise FileExistsError(f"{directory} already holds token files")
    ship_library(spark)
    bits = required_bits(max(vocabulary.size, end_id + 1))
    broadcast_vocab = spark.sparkContext.broadcast(vocabulary)
    root_uri = directory.uri()

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partition_id = TaskContext.get().partitionId()
        chunks = split_batches_by_size(batches, 1, ENCODING_BATCH_BYTES)
        encoded = (
            (
                chunk["doc_id"],
                broadcast_vocab.value.encode(chunk["text"]).ending_with(end_id),
            )
            for chunk in chunks
        )
        fs, path = _resolve_filesystem(root_uri)
        for shard_index, first_batch in enumerate(encoded):
            filename = f"shard-{partition_id:08d}-{shard_index:06d}-{uuid.uuid4().hex[:8]}.tokens"
            fs.create_dir(path)
            with fs.open_output_stream(f"{path}/{filename}") as stream:
                n_documents, n_tokens = _write_shard(
                    stream, chain([first_batch], encoded), bits, layout
                )
            yield pa.record_batch(
                {
                    "file": [filename],
                    "n_documents": [n_documents],
                    "n_tokens": [n_tokens],
                }
            )

    sort_keys = ["doc_id", xxhash64("text")]
    texts = docs.select(
        quoted_col(id_column).cast("long").alias("doc_id"),
        text_or_empty(text_column).alias("text"),
    )
    # Salt with the input partition id to spread heavily duplicated rows across ranges. It is stable on task retry.
    partitioned = texts.withColumn("origin", spark_partition_id()).repartitionByRange(
        *sort_keys, "origin"
    )
    ordered = partitioned.drop("origin").sortWithinPartitions(*sort_keys)
    shards = materialize(
        ordered.mapInArrow(
            write_partition, "file string, n_documents long, n_tokens long"
        ),
        "token-shards",
    )
    first_token = F.sum("n_tokens").over(Window.orderBy("file")) - col("n_tokens")
    return save_parquet(
        shards.withColumn("first_token", first_token), directory / MANIFEST
    )


def read_token_files(directory: Location) -> DataFrame:
    """Return one row per document: ``doc_id``, ``start`` (its global token offset), ``n_tokens`` and ``ids``."""
    ship_library(directory.spark)
    root_uri = directory.uri()

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, path = _resolve_filesystem(root_uri)
        for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
            with fs.open_input_file(f"{path}/{entry['file']}") as file:
                yield from TokenShard(file).documents(entry["first_token"])

    manifest = read_table(directory / MANIFEST)
    partitioned_by_shard = manifest.repartitionByRange(max(manifest.count(), 1), "file")
    return partitioned_by_shard.mapInArrow(
        read_partition, "doc_id long, start long, n_tokens long, ids binary"
    )


def read_token_range(directory: Location, start: int, stop: int) -> np.ndarray:
    """Return the token ids in ``[start, stop)``, clipped to the end of the corpus, reading only the blocks needed."""
    first_token = col("first_token")
    shards = read_table(directory / MANIFEST).where(
        (first_token < stop) & (first_token + col("n_tokens") > start)
    )
    fs, path = _resolve_filesystem(directory.uri())
    chunks = [np.empty(0, TOKEN_DTYPE)]
    for entry in shards.orderBy("file").collect():
        with fs.open_input_file(f"{path}/{entry.file}") as file:
            local_range = max(start - entry.first_token, 0), min(
                stop - entry.first_token, entry.n_tokens
            )
            chunks.append(TokenShard(file).tokens(*local_range))
    return np.concatenate(chunks)


class TokenShard:
    """A random-access reader for an open shard file."""

    def __init__(self, file: pa.NativeFile):
        self._file = file
        trailer_offset = file.size() - _TRAILER.size
        trailer = file.read_at(_TRAILER.size, max(trailer_offset, 0))
        if trailer_offset < 0 or not trailer.endswith(_MAGIC):
            raise ValueError("not a complete token shard")
        self.bits, self._block_tokens, n_blocks, n_documents, _ = _TRAILER.unpack(
            trailer
        )
        n_entries = n_blocks + 2 * n_documents + 2
        index_size = n_entries * _INDEX_DTYPE.itemsize + n_documents
        index = file.read_at(index_size, trailer_offset - index_size)
        sections = np.split(
            np.frombuffer(index, _INDEX_DTYPE, n_entries),
            [n_blocks + 1, n_blocks + n_documents + 2],
        )
        self._block_offsets, self.starts, ids = sections
        self.doc_ids = pa.array(
            ids, mask=np.frombuffer(index, bool, offset=index_size - n_documents)
        )

    def tokens(self, start: int, stop: int) -> np.ndarray:
        first_block, offset = divmod(start, self._block_tokens)
        begin, end = self._block_offsets[[first_block, -(-stop // self._block_tokens)]]
        return unpack_bits(self._file.read_at(end - begin, begin), self.bits)[
            offset : offset + stop - start
        ]

    def documents(self, first_token: int = 0) -> Iterator[pa.RecordBatch]:
        for doc_start, doc_stop in chunk_ranges_by_size(
            np.diff(self.starts), _TOKENS_PER_READ
        ):
            starts = self.starts[doc_start : doc_stop + 1]
            ids = Ragged(self.tokens(starts[0], starts[-1]), starts - starts[0])
            columns = (
                self.doc_ids[doc_start:doc_stop],
                starts[:-1] + first_token,
                ids.lengths,
                ids.to_binary().cast("binary"),
            )
            yield pa.record_batch(list(columns), ["doc_id", "start", "n_tokens", "ids"])


def _write_shard(
    stream: pa.NativeFile,
    encoded: Iterator[tuple[pa.Array, Ragged]],
    bits: int,
    layout: ShardLayout,
) -> tuple[int, int]:
    """Write batches until the shard is full or the input is exhausted, and return the document and token counts."""
    doc_ids = []
    lengths = []
    n_tokens = 0
    remainder = np.empty(0, TOKEN_DTYPE)
    for batch_ids, batch in encoded:
        doc_ids.append(pa.array(batch_ids.to_pylist(), pa.int64()))
        lengths.append(batch.lengths)
        n_tokens += len(batch.values)
        values = np.concatenate([remainder, batch.values])
        full_blocks, remainder = np.split(
            values, [len(values) - len(values) % layout.block_tokens]
        )
        stream.write(pack_bits(full_blocks, bits))
        if n_tokens >= layout.shard_tokens:
            break
    stream.write(pack_bits(remainder, bits))

    block_offsets = np.append(
        np.arange(0, stream.tell(), layout.block_tokens * bits // 8), stream.tell()
    )
    ids = pa.concat_arrays(doc_ids)
    starts = np.concatenate([[0], *lengths]).cumsum()
    stream.write(
        np.concatenate([block_offsets, starts, ids.fill_null(0).to_numpy()])
        .astype(_INDEX_DTYPE)
        .tobytes()
    )
    stream.write(ids.is_null().to_numpy(zero_copy_only=False).tobytes())
    stream.write(
        _TRAILER.pack(
            bits, layout.block_tokens, len(block_offsets) - 1, len(ids), _MAGIC
        )
    )
    return len(ids), n_tokens


def _resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    """Resolve a Hadoop URI to an Arrow filesystem and path, mapping the s3a and s3n schemes to Arrow's s3."""
    return FileSystem.from_uri(re.sub(r"^s3[an]:", "s3:", uri))
