"""Pack documents into as few training sequences as possible, splitting only those that exceed the capacity."""

from collections import Counter
from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    collect_list,
    concat,
    expr,
    lit,
    monotonically_increasing_id,
    pmod,
    row_number,
    sort_array,
    struct,
    xxhash64,
)
from pyspark.sql.types import StructType

from riskloom.llm.batches import Ragged, split_batches_by_size
from riskloom.llm.columns import passthrough_columns, quoted_col, text_or_empty
from riskloom.llm.packing_plan import Pattern, plan_sequences
from riskloom.llm.tokenizing import ENCODING_BATCH_BYTES, Vocabulary
from riskloom.sources.shipping import ship_library
from riskloom.sources.workspace import materialize

SEQUENCE_TOKENS = 2048

_SLOT_COLUMNS = (
    "length",
    "first_rank",
    "end_rank",
    "each",
    "first_sequence",
    "first_offset",
)


def split_into_pieces(
    docs: DataFrame,
    vocabulary: Vocabulary,
    end_id: int,
    capacity: int = SEQUENCE_TOKENS,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Tokenize documents into one row per piece: document id, ``piece``, ``start``, ``length`` and ``ids``.

    ``start`` is the token offset within the document. ``end_id`` is appended to every document, so a null
    or empty text yields a piece of length 1. If a document exceeds the capacity, its first piece holds the
    remainder and the rest are full. Each input row is split independently, regardless of its id.
    """
    ship_library(docs.sparkSession)
    broadcast_vocabulary = docs.sparkSession.sparkContext.broadcast(vocabulary)
    texts = docs.select(quoted_col(id_column), text_or_empty(text_column).alias("text"))
    schema = StructType(
        [
            texts.schema[0],
            *StructType.fromDDL("piece int, start long, length long, ids binary"),
        ]
    )

    def tokenize_and_split(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_size(batches, 1, ENCODING_BATCH_BYTES):
            token_ids = broadcast_vocabulary.value.encode(batch["text"]).ending_with(
                end_id
            )
            piece_counts = -(-token_ids.lengths // capacity)
            row_idx = np.repeat(np.arange(len(batch)), piece_counts)
            piece_idx = (
                np.arange(len(row_idx))
                - (piece_counts.cumsum() - piece_counts)[row_idx]
            )
            end = (
                token_ids.lengths[row_idx]
                - (piece_counts[row_idx] - 1 - piece_idx) * capacity
            )
            length = np.minimum(end, capacity)
            serialized_ids = (
                Ragged.of_lengths(token_ids.values, length).to_binary().cast("binary")
            )
            yield pa.record_batch(
                [
                    batch[0].take(row_idx),
                    piece_idx.astype("i4"),
                    end - length,
                    length,
                    serialized_ids,
                ],
                schema.names,
            )

    return texts.mapInArrow(tokenize_and_split, schema)


def pack_pieces(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to rows that have a ``length``; both start at 0 and leave no gaps.

    Only the length histogram is collected, and the size of the broadcast plan is bounded by the capacity. Pieces
    of equal length, including duplicate rows, fill that length's slots in arbitrary order. Raises ``ValueError``
    if a length is null or outside 1 to ``capacity``.
    """
    spark = pieces.sparkSession
    row = struct(*passthrough_columns(pieces.columns, ["sequence_id", "offset"])).alias(
        "row"
    )
    indexed_df = pieces.select(
        row, "length", monotonically_increasing_id().alias("row_no")
    )
    materialized_df = materialize(indexed_df, "pieces", compression="zstd")
    plan = plan_sequences(
        dict(materialized_df.groupBy("length").count().collect()), capacity
    )
    slots = spark.createDataFrame(
        pa.table(dict(zip(_SLOT_COLUMNS, _build_slots(plan).T.copy(), strict=True)))
    )

    rank = col("rank")
    pieces_per_sequence = col("each")
    joined_df = _rank_within_length(materialized_df).join(broadcast(slots), "length")
    return joined_df.where(
        (rank >= col("first_rank")) & (rank < col("end_rank"))
    ).select(
        "row.*",
        expr("first_sequence + (rank - first_rank) div each").alias("sequence_id"),
        (
            col("first_offset")
            + (rank - col("first_rank")) % pieces_per_sequence * col("length")
        ).alias("offset"),
    )


def assemble_sequences(packed_df: DataFrame, id_column: str = "doc_id") -> DataFrame:
    """Return one row per sequence: its ``ids``, plus its pieces' ``documents`` and ``offsets`` for attention masks."""

    def concat_ids(acc: Column, ids: Column) -> Column:
        return concat(acc, ids)

    pieces = sort_array(
        collect_list(struct("offset", quoted_col(id_column).alias("document"), "ids"))
    )
    return packed_df.groupBy("sequence_id").agg(
        aggregate(pieces.ids, lit(b""), concat_ids).alias("ids"),
        pieces.document.alias("documents"),
        pieces.offset.alias("offsets"),
    )


def _rank_within_length(pieces: DataFrame) -> DataFrame:
    """Rank the pieces of each length from 0. Salting avoids partition skew on common lengths."""
    n_salts = int(pieces.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    salted_df = pieces.withColumn("salt", pmod(xxhash64("row_no"), lit(n_salts)))
    preceding_count = F.sum("count").over(
        Window.partitionBy("length").orderBy("salt")
    ) - col("count")
    salt_offsets = (
        salted_df.groupBy("length", "salt")
        .count()
        .select("length", "salt", preceding_count.alias("before"))
    )
    local_rank = (
        row_number().over(Window.partitionBy("length", "salt").orderBy("row_no")) - 1
    )
    ranked_df = salted_df.withColumn("within", local_rank).join(
        salt_offsets, ["length", "salt"]
    )
    return ranked_df.withColumn("rank", col("before") + col("within"))


def _build_slots(plan: Counter[Pattern]) -> np.ndarray:
    """Return the range of piece ranks assigned to each (pattern, length) pair, as rows of ``_SLOT_COLUMNS``."""
    slots, next_rank, sequence_id = [], Counter(), 0
    for pattern, n_sequences in plan.items():
        offset = 0
        for length, group in groupby(sorted(pattern, reverse=True)):
            pieces_per_sequence = len(list(group))
            slots.append(
                (
                    length,
                    next_rank[length],
                    next_rank[length] + pieces_per_sequence * n_sequences,
                    pieces_per_sequence,
                    sequence_id,
                    offset,
                )
            )
            next_rank[length] += pieces_per_sequence * n_sequences
            offset += pieces_per_sequence * length
        sequence_id += n_sequences
    return np.array(slots, np.int64).reshape(-1, len(_SLOT_COLUMNS))
