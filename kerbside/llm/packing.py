"""Packing documents into training sequences by best-fit decreasing vector bin packing.

A sequence has three capacity limits: token count, document count and intra-document attention cost
(the sum of squared document lengths). Document chunks are packed in descending order of length.
Among the sequences where a chunk fits all three limits, it is assigned to the one left with the
smallest weighted residual capacity. A new sequence is started only if the chunk fits in none.

Chunks are hashed into pools of a few thousand, and each pool is packed independently. Every pool
follows the corpus's length distribution, so the overhead is at most about one sequence per pool.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    floor,
    lit,
    octet_length,
    pmod,
    sort_array,
    spark_partition_id,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema

from kerbside.llm.buffers import split_bytes, split_spans, rebatch_by_size
from kerbside.llm.rows import text_or_empty
from kerbside.llm.tokens import ID_TYPE, DocumentEncoder
from kerbside.schemas import LONG, build_schema

POOL_PIECES = 4096

# Maximum number of pools per task, regardless of corpus size.
POOLS_PER_TASK = 16

# Deliberately underestimates bytes per token, so pools err on the small side.
_BYTES_PER_TOKEN = 2


@dataclass(frozen=True)
class Capacity:
    """Per-sequence capacity limits, and the weight of each in the residual capacity score.

    ``attention`` is a fraction of the attention cost of a single document that fills the sequence.
    """

    tokens: int = 2048
    documents: int = 256
    attention: float = 1.0
    weights: tuple[float, float, float] = (1.0, 0.02, 0.02)

    def __post_init__(self) -> None:
        if min(self.limits) < 1:
            raise ValueError("a sequence must have room for a document of one token")

    @property
    def limits(self) -> tuple[int, int, int]:
        """The maximum token count, document count and sum of squared lengths."""
        return self.tokens, self.documents, int(self.attention * self.tokens**2)

    @property
    def longest_piece(self) -> int:
        """The maximum length, in tokens, of a chunk that fits in a sequence."""
        return min(self.tokens, math.isqrt(self.limits[2]))


def chunk_documents(
    docs: DataFrame, encoder: DocumentEncoder, max_length: int
) -> DataFrame:
    """Tokenize documents, splitting those over ``max_length`` tokens into chunks of that length.

    Returns ``doc_id``, ``piece`` (zero-based chunk index), ``start`` (token offset in the
    document), ``length`` and ``ids`` (binary, see ``ID_TYPE``). Every row yields at least one
    chunk; null or empty text yields just the end-of-document token. Null and duplicate document IDs
    are passed through unchanged. Other columns are ignored.
    """

    def encode_and_chunk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_size(batches):
            token_ids, offsets = encoder.encode(batch["text"])
            doc_indices, chunk_indices, chunk_offsets = split_spans(offsets, max_length)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(doc_indices),
                    "piece": chunk_indices.astype(np.int32),
                    "start": chunk_indices * max_length,
                    "length": np.diff(chunk_offsets),
                    "ids": split_bytes(
                        token_ids.view(np.uint8), chunk_offsets * ID_TYPE.itemsize
                    ),
                }
            )

    texts = docs.select(col("doc_id").cast("bigint"), text_or_empty().alias("text"))
    return texts.mapInArrow(
        encode_and_chunk, "doc_id long, piece int, start long, length long, ids binary"
    )


def estimate_pool_count(
    docs: DataFrame, capacity: Capacity, pool_size: int = POOL_PIECES
) -> int:
    """Estimate the number of pools needed for ``docs`` without tokenizing them."""
    chunk_bytes = capacity.longest_piece * _BYTES_PER_TOKEN
    num_chunks = docs.agg(
        F.sum(1 + floor(octet_length(text_or_empty()) / chunk_bytes))
    ).first()[0]
    return math.ceil((num_chunks or 1) / pool_size)


def assign_sequences(chunks: DataFrame, capacity: Capacity, pools: int) -> DataFrame:
    """Assign each chunk a ``sequence_id`` and an ``offset`` within that sequence, leaving no gaps.

    ``chunks`` must have ``doc_id``, ``piece`` and ``length``. Existing ``sequence_id`` and
    ``offset`` columns are replaced, and all others are preserved. Ties are broken by the lower
    ``doc_id`` and the earlier sequence.
    """
    chunks = chunks.drop("sequence_id", "offset")
    # Salt with the partition ID so rows with identical or null document IDs are also spread out.
    pool_id = pmod(
        xxhash64("doc_id", "piece", "length", spark_partition_id()), lit(pools)
    )
    pooled = chunks.select(
        pool_id.cast("int").alias("pool"), struct("*").alias("piece")
    )
    output_schema = build_schema(
        piece=chunks.schema.toNullable(), sequence_id=LONG, offset=LONG
    )
    chunk_type = to_arrow_schema(output_schema).field("piece").type

    def pack_pool(table: pa.Table) -> pa.Table:
        order = [
            ("length", "descending"),
            ("doc_id", "ascending"),
            ("piece", "ascending"),
        ]
        keys = pa.table(
            {name: pc.struct_field(table["piece"], name) for name, _ in order}
        )
        sort_indices = pc.sort_indices(keys, order)
        sequences, offsets = pack_best_fit(
            keys["length"].take(sort_indices).to_pylist(), capacity
        )
        return pa.table(
            {
                "piece": table["piece"].take(sort_indices).cast(chunk_type),
                "sequence_id": sequences * pools + table["pool"][0].as_py(),
                "offset": offsets,
            }
        )

    packed = (
        _partition_pools_round_robin(pooled, pools)
        .groupBy("pool")
        .applyInArrow(pack_pool, output_schema)
    )
    return packed.select("piece.*", "sequence_id", "offset")


def _partition_pools_round_robin(pooled: DataFrame, pools: int) -> DataFrame:
    """Assign pools to partitions round-robin, since hash partitioning would be uneven."""
    shuffle_partitions = int(
        pooled.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    num_partitions = max(
        min(pools, shuffle_partitions), math.ceil(pools / POOLS_PER_TASK)
    )
    return pooled.repartitionById(num_partitions, "pool")


def pack_best_fit(
    lengths: list[int], capacity: Capacity
) -> tuple[np.ndarray, np.ndarray]:
    """Pack one pool's chunks in the given order and return their sequence indices and offsets."""
    if lengths and max(lengths) > capacity.longest_piece:
        raise ValueError(f"a piece of {max(lengths)} tokens fits into no sequence")
    limits = np.array(capacity.limits)
    scale = np.array(capacity.weights) / limits
    remaining = np.repeat(limits[:, None], len(lengths), axis=1)
    # A chunk uses the same capacity in any sequence, so residuals can be compared before adding it.
    residual = scale @ remaining
    sequences, offsets, num_sequences = [], [], 0
    for length in lengths:
        tokens, documents, attention = remaining[:, :num_sequences]
        candidates = np.flatnonzero(
            (tokens >= length) & (documents > 0) & (attention >= length**2)
        )
        best_index = (
            candidates[residual[candidates].argmin()]
            if len(candidates)
            else num_sequences
        )
        num_sequences = max(num_sequences, best_index + 1)
        sequences.append(best_index)
        offsets.append(capacity.tokens - remaining[0, best_index])
        remaining[:, best_index] -= (length, 1, length**2)
        residual[best_index] = scale @ remaining[:, best_index]
    return np.array(sequences, np.int64), np.array(offsets, np.int64)


def pack_documents(
    docs: DataFrame, encoder: DocumentEncoder, capacity: Capacity = Capacity()
) -> DataFrame:
    """Run :func:`chunk_documents`, then :func:`assign_sequences`. Empty input gives no chunks."""
    chunks = chunk_documents(docs, encoder, capacity.longest_piece)
    return assign_sequences(chunks, capacity, estimate_pool_count(docs, capacity))


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id`` with its ``ids`` and per-chunk ``doc_ids``/``offsets``."""
    chunks = sort_array(collect_list(struct("offset", "doc_id", "ids"))).alias("pieces")
    token_ids = aggregate("pieces.ids", lit(b""), lambda acc, x: concat(acc, x))
    return (
        packed.groupBy("sequence_id")
        .agg(chunks)
        .select(
            "sequence_id",
            token_ids.alias("ids"),
            col("pieces.doc_id").alias("doc_ids"),
            col("pieces.offset").alias("offsets"),
        )
    )
