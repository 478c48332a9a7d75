"""Near-duplicate detection with SimHash fingerprints and meet-in-the-middle ball hashing.

Texts are scanned once to compute fingerprints. Fingerprints are deduplicated before the search, so
a group of exact duplicates costs no more than one document, regardless of its size.
"""

from __future__ import annotations

from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, coalesce, col, isnull, struct
from xxhash import xxh64_intdigest

from kerbside.llm.ball_hashing import CELL_VARIANTS, link_fingerprints
from kerbside.llm.components import connected_components
from kerbside.llm.rows import fetch_kept_documents, row_key, text_or_empty
from kerbside.operators.skew import skew_aware_join, repeat_rows
from kerbside.workspace import materialize

# Matches the seed of Spark's built-in ``xxhash64``, so shingle hashes can be reproduced in SQL.
HASH_SEED = 42

_SHINGLES_PER_BATCH = 1 << 15


def simhash(text: Column, shingle_words: int = 4) -> Column:
    """Compute a text's fingerprint: the bits set in more than half of its shingles' XXH64 hashes.

    Words are split on ASCII whitespace and only A-Z is lowercased. Every occurrence of a shingle is
    counted. A text with fewer than ``shingle_words`` words is a single shingle, and a null or blank
    text has fingerprint 0.
    """

    def fingerprint_batch(texts: pa.Array) -> pa.Array:
        values = (_fingerprint(text.as_py() or b"", shingle_words) for text in texts)
        return pa.array(np.fromiter(values, np.uint64, len(texts)).view(np.int64))

    return arrow_udf(fingerprint_batch, "bigint")(text.cast("binary"))


def _fingerprint(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shifted = (
        islice(words, offset, None) for offset in range(min(shingle_words, len(words)))
    )
    hashes = map(xxh64_intdigest, map(b" ".join, zip(*shifted)), repeat(HASH_SEED))
    bit_counts, n_shingles = np.zeros(64, np.int64), 0
    while len(batch := np.fromiter(islice(hashes, _SHINGLES_PER_BATCH), ">u8")):
        bit_counts += (
            np.unpackbits(batch.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint16)
        )
        n_shingles += len(batch)
    return int.from_bytes(np.packbits(2 * bit_counts > n_shingles).tobytes())


def find_near_duplicates(
    docs: DataFrame,
    *,
    shingle_words: int = 4,
    max_distance: int = 4,
    cell_variants: int = CELL_VARIANTS,
) -> DataFrame:
    """Transitively group documents with fingerprints within Hamming distance ``max_distance``.

    Returns ``doc_id``, ``fingerprint``, ``component_id`` (the smallest id in the group),
    ``group_size``, ``kept`` and ``row`` for every row. Exactly one row per group is kept, the one
    with the smallest id, even with duplicate ids or rows. Null ids sort last, so ``component_id``
    is null only if every id in the group is null. Null and blank texts have fingerprint 0 and are
    grouped together. Other columns are ignored, and empty input gives empty output.
    """
    hashed = docs.select(
        row_key(docs), simhash(text_or_empty(), shingle_words).alias("fingerprint")
    )
    row_counts = materialize(
        hashed.groupBy("row", "fingerprint").count(), "fingerprints"
    )
    sort_key = struct(isnull("row.doc_id").alias("nameless"), "row")
    fingerprints = row_counts.groupBy("fingerprint").agg(
        F.min(sort_key).alias("first"), F.sum("count").alias("n")
    )
    fingerprints = materialize(fingerprints, "distinct-fingerprints")

    components = connected_components(
        link_fingerprints(fingerprints, max_distance, cell_variants)
    )
    members = fingerprints.join(
        components.withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
    )
    members = materialize(
        members.withColumn("root", coalesce("root", "fingerprint")), "rooted"
    )
    groups = members.groupBy("root").agg(
        F.min("first")["row"].alias("keeper"), F.sum("n").alias("group_size")
    )
    assignments = skew_aware_join(
        members, materialize(groups, "groups"), "root", spread_by="fingerprint"
    )
    assignments = materialize(
        assignments.select("fingerprint", "keeper", "group_size"), "verdicts"
    )

    return repeat_rows(
        skew_aware_join(row_counts, assignments, "fingerprint", spread_by="row"),
        "count",
    ).select(
        "row.doc_id",
        "fingerprint",
        col("keeper.doc_id").alias("component_id"),
        "group_size",
        ((col("row") == col("keeper")) & (col("copy") == 1)).alias("kept"),
        "row",
    )


def drop_near_duplicates(docs: DataFrame, **options: int) -> DataFrame:
    """Return the rows that :func:`find_near_duplicates` keeps, with all their columns."""
    return fetch_kept_documents(find_near_duplicates(docs, **options), docs)
