"""Exact deduplication by hierarchical, sort-based assignment of block IDs.

Texts are split into fixed-size blocks. Sorting groups equal blocks together, and each run of equal
blocks gets an integer ID. Adjacent IDs are then paired, the pairs are sorted and assigned IDs in
the same way, and this repeats until each document has a single ID. IDs are assigned by comparing
contents, so two documents share an ID if and only if their texts are equal: collisions are
impossible, regardless of corpus size or adversarial input.

The text is shuffled once. Each subsequent level has at most half the rows of the previous one, and
blocks shared by many documents are distributed across tasks to avoid skew.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    coalesce,
    col,
    concat_ws,
    isnotnull,
    isnull,
    shiftright,
    spark_partition_id,
    when,
    xxhash64,
)

from kerbside.llm.buffers import (
    split_bytes,
    split_spans,
    flatten_bytes,
    rebatch_by_size,
)
from kerbside.llm.rows import ROW_KEY_TYPE, fetch_kept_documents, row_key, text_or_empty
from kerbside.operators.skew import skew_aware_join, repeat_rows
from kerbside.workspace import evaluated, materialize

BLOCK_BYTES = 1024

# ``width`` is the document's symbol count at this level. ``count`` is the number of identical rows.
_BLOCK_POSITION_FIELDS = (
    f"row {ROW_KEY_TYPE}, count bigint, width bigint, position bigint"
)

# A symbol ID packs the level, the partition ID and the run index within that sorted partition.
_PARTITION_BITS, _RUN_BITS = 22, 36


def normalize_text(text: Column) -> Column:
    """Normalize text for comparison by lowercasing ASCII letters only."""

    def ascii_lower(texts: pa.Array) -> pa.Array:
        return pc.ascii_lower(texts)

    return arrow_udf(ascii_lower, "string")(text)


def assign_content_ids(docs: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Return each ``row`` with its ``count`` and a content ID in ``identity``.

    Rows share an ID if and only if their texts are equal. IDs are not comparable across calls.
    """
    split_blocks = partial(_split_into_blocks, block_bytes=block_bytes)
    texts = docs.select(row_key(docs), text_or_empty().alias("text"))
    levels = [
        _assign_symbol_ids(
            texts.mapInArrow(split_blocks, f"{_BLOCK_POSITION_FIELDS}, symbol binary"),
            0,
        )
    ]
    max_width = levels[0].agg(F.max("width")).first()[0] or 1
    for level in range(1, (max_width - 1).bit_length() + 1):
        levels.append(
            _assign_symbol_ids(
                _pair_adjacent_ids(levels[-1].filter("width > 1")), level
            )
        )
    roots = reduce(DataFrame.union, levels).filter("width = 1")
    content_id = col("name").alias("identity")
    return roots.groupBy("row", content_id).agg(F.sum("count").alias("count"))


def _split_into_blocks(
    batches: Iterator[pa.RecordBatch], block_bytes: int
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_size(batches):
        data, offsets = flatten_bytes(pc.ascii_lower(batch["text"]))
        doc_indices, positions, block_offsets = split_spans(offsets, block_bytes)
        yield pa.record_batch(
            {
                "row": batch["row"].take(doc_indices),
                "count": np.ones_like(doc_indices),
                "width": np.bincount(doc_indices)[doc_indices],
                "position": positions,
                "symbol": split_bytes(data, block_offsets),
            }
        )


def _pair_adjacent_ids(symbol_ids: DataFrame) -> DataFrame:
    """Build the next level's symbols from adjacent ID pairs. A trailing odd ID stays unpaired."""
    is_left = col("position") % 2 == 0
    left, right = (F.max(when(side, col("name"))) for side in (is_left, ~is_left))
    return symbol_ids.groupBy(
        "row",
        shiftright(col("width") + 1, 1).alias("width"),
        shiftright("position", 1).alias("position"),
    ).agg(
        F.sum(when(is_left, col("count"))).alias("count"),
        concat_ws(" ", F.hex(left), F.hex(right)).cast("binary").alias("symbol"),
    )


def _assign_symbol_ids(symbols: DataFrame, level: int) -> DataFrame:
    """Replace each ``symbol`` with an integer ID in the ``name`` column.

    Any sort order that keeps equal symbols adjacent works. Sorting by hash first keeps range bounds
    small and comparisons cheap, and salting spreads a frequent symbol across partitions. Each
    partition gives it a different ID, so IDs at partition boundaries are reconciled afterwards.
    """
    salt = xxhash64("row", "position", spark_partition_id())
    runs = (
        symbols.withColumns({"route": xxhash64("symbol"), "salt": salt})
        .repartitionByRange("route", "salt")
        .sortWithinPartitions("route", "symbol")
        .select("row", "count", "width", "position", "route", "symbol")
        .mapInArrow(
            partial(_assign_run_ids, level=level),
            f"{_BLOCK_POSITION_FIELDS}, name bigint, edge binary",
        )
    )
    runs = materialize(runs, "names")
    min_id = F.min("name").over(Window.partitionBy("edge")).alias("least")
    # Small enough to broadcast: at most two boundaries per partition, regardless of row count.
    id_mapping = evaluated(
        runs.filter(isnotnull("edge")).select("name", min_id).filter("least < name")
    )
    return (
        runs.filter(isnull("edge"))
        .join(broadcast(id_mapping), "name", "left")
        .select(
            "row", "count", "width", "position", coalesce("least", "name").alias("name")
        )
    )


def _assign_run_ids(
    batches: Iterator[pa.RecordBatch], level: int
) -> Iterator[pa.RecordBatch]:
    """Assign IDs to a sorted partition's runs, then re-emit boundary runs with their symbols."""
    last_id = (level << _PARTITION_BITS | TaskContext.get().partitionId()) << _RUN_BITS
    last_symbol, first_hash, boundaries = None, None, {}
    for batch in filter(len, batches):
        symbols, hashes = batch["symbol"], batch["route"].to_numpy()
        changes = pc.not_equal(symbols[1:], symbols[:-1]).to_numpy(zero_copy_only=False)
        is_run_start = np.append(symbols[0].as_py() != last_symbol, changes)
        run_ids = last_id + np.cumsum(is_run_start)
        id_batch = batch.drop_columns(["route", "symbol"]).append_column(
            "name", pa.array(run_ids)
        )
        yield id_batch.append_column("edge", pa.nulls(len(batch), symbols.type))

        last_id = run_ids[-1]
        last_symbol = symbols[-1].as_py()
        first_hash = hashes[0] if first_hash is None else first_hash
        boundaries = {key: boundaries.get(key, []) for key in (first_hash, hashes[-1])}
        for key, boundary_batches in boundaries.items():
            if len(indices := np.flatnonzero(is_run_start & (hashes == key))):
                boundary_batches.append(
                    id_batch.take(indices).append_column("edge", symbols.take(indices))
                )
    for boundary_batches in boundaries.values():
        yield from boundary_batches


def find_exact_duplicates(docs: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Group documents whose texts are identical after ASCII lowercasing.

    Returns ``doc_id``, ``keep_id`` (the largest ID in the group), ``group_size``, ``kept`` and
    ``row`` for every input row. Exactly one row per group is kept, even with duplicate IDs or rows.
    Null IDs rank lowest, so ``keep_id`` is null only if every ID in the group is. Null and empty
    texts are treated as equal. Other columns are ignored, and empty input gives an empty result.
    """
    content_ids = materialize(assign_content_ids(docs, block_bytes), "identities")
    groups = content_ids.groupBy("identity").agg(
        F.max("row").alias("keeper"), F.sum("count").alias("group_size")
    )
    duplicate_groups = materialize(groups.filter("group_size > 1"), "copied")
    canonical_row = coalesce("keeper", "row")
    joined = skew_aware_join(
        content_ids, duplicate_groups, "identity", spread_by="row", how="left"
    )
    return repeat_rows(joined, "count").select(
        "row.doc_id",
        canonical_row["doc_id"].alias("keep_id"),
        coalesce("group_size", "count").alias("group_size"),
        ((col("row") == canonical_row) & (col("copy") == 1)).alias("kept"),
        "row",
    )


def drop_exact_duplicates(docs: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Return the rows kept by :func:`find_exact_duplicates`, with all their columns."""
    return fetch_kept_documents(find_exact_duplicates(docs, block_bytes), docs)
