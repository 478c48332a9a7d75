"""Link 64-bit fingerprints within a Hamming distance using a meet-in-the-middle search.

Two fingerprints are within distance d only if their Hamming balls of radius d / 2 intersect. Each
fingerprint therefore emits every variant in its ball (2081 for d = 4). The variants are shuffled,
and collisions produce the links.

The shuffle key is a variant's bit prefix, called its *cell*. All of a fingerprint's variants in one
cell are shuffled as a single *prefix row*, which encodes the bit flips within that prefix. The task
processing the cell enumerates the remaining flips. With an 8-bit prefix, 37 rows represent all 2081
variants. An oversized cell, caused by a large corpus or a large group of near-duplicates, is split
on the next 8 bits until it fits. No variants are dropped.
"""

from __future__ import annotations

from functools import reduce
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    col,
    explode,
    get,
    isnotnull,
    isnull,
    lit,
    shiftleft,
    shiftrightunsigned,
)

from kerbside.llm.components import LINK_SCHEMA, build_star_links
from kerbside.operators.skew import skew_aware_join
from kerbside.workspace import materialize

# Maximum number of variants that a task holds in memory at once.
CELL_VARIANTS = 1 << 22

# Beyond this distance a single Hamming ball has hundreds of thousands of variants.
MAX_DISTANCE = 6

_STEP_BITS = 8


def link_fingerprints(
    fingerprints: DataFrame, max_distance: int, max_cell_variants: int = CELL_VARIANTS
) -> DataFrame:
    """Link distinct ``fingerprint`` values, preserving the connectivity of all matching pairs.

    Pairs within ``max_distance`` are never fully enumerated, since their number is quadratic in
    the size of a near-duplicate group. Each cell reduces its verified pairs with
    :func:`~kerbside.llm.components.build_star_links`.
    """
    if not 0 <= max_distance <= MAX_DISTANCE:
        raise ValueError(f"the distance must be between 0 and {MAX_DISTANCE}")
    radius = (max_distance + 1) // 2
    prefixes = fingerprints.select("fingerprint", lit(0).cast("bigint").alias("cell"))
    links = []
    for suffix_bits in range(64 - _STEP_BITS, -1, -_STEP_BITS):
        prefixes = _extend_prefixes(prefixes, suffix_bits, radius)
        num_variants = F.sum(
            _ball_size(suffix_bits, radius, _prefix_distance(suffix_bits))
        )
        cell_sizes = prefixes.groupBy("cell").agg(num_variants.alias("load"))
        oversized = materialize(
            cell_sizes.filter(col("load") > max_cell_variants), "crowded-cells"
        )
        if suffix_bits == 0 or oversized.isEmpty():
            links.append(_link_within_cells(prefixes, suffix_bits, max_distance))
            break
        joined = skew_aware_join(
            prefixes, oversized, "cell", spread_by="fingerprint", how="left"
        )
        links.append(
            _link_within_cells(joined.filter(isnull("load")), suffix_bits, max_distance)
        )
        prefixes = materialize(joined.filter(isnotnull("load")).drop("load"), "stems")
    return reduce(DataFrame.union, links)


def _flip_masks(num_bits: int, radius: int) -> list[int]:
    """Return all masks that flip at most ``radius`` of the low ``num_bits``, fewest flips first."""
    combos_by_size = (
        combinations(range(num_bits), flips) for flips in range(radius + 1)
    )
    return [
        sum(1 << bit for bit in combo) for combos in combos_by_size for combo in combos
    ]


def _prefix_distance(suffix_bits: int) -> Column:
    """Return the Hamming distance between a row's cell and its fingerprint's prefix."""
    if suffix_bits == 64:
        return lit(0)
    return bit_count(
        shiftrightunsigned("fingerprint", suffix_bits).bitwiseXOR(col("cell"))
    )


def _ball_size(num_bits: int, radius: int, flips_used: Column) -> Column:
    """Count the variants of ``num_bits`` bits within distance ``radius - flips_used``."""
    sizes = [len(_flip_masks(num_bits, radius - used)) for used in range(radius + 1)]
    return get(lit(sizes), flips_used)


def _extend_prefixes(prefixes: DataFrame, suffix_bits: int, radius: int) -> DataFrame:
    """Extend each prefix by ``_STEP_BITS``, emitting a row per extension within ``radius``."""
    num_masks = _ball_size(
        _STEP_BITS, radius, _prefix_distance(suffix_bits + _STEP_BITS)
    )
    masks = F.slice(lit(_flip_masks(_STEP_BITS, radius)), 1, num_masks)
    next_bits = shiftrightunsigned("fingerprint", suffix_bits).bitwiseAND(
        (1 << _STEP_BITS) - 1
    )
    cell = shiftleft("cell", _STEP_BITS).bitwiseOR(next_bits.bitwiseXOR(col("mask")))
    return prefixes.withColumn("mask", explode(masks)).select(
        "fingerprint", cell.alias("cell")
    )


def _link_within_cells(
    prefixes: DataFrame, suffix_bits: int, max_distance: int
) -> DataFrame:
    radius = (max_distance + 1) // 2
    masks = [
        np.array(_flip_masks(suffix_bits, flips), np.uint64)
        for flips in range(radius, -1, -1)
    ]

    def link_cell(cell: pa.Table) -> pa.Table:
        fingerprints = cell["fingerprint"].to_numpy().view(np.uint64)
        prefix_flips = (
            fingerprints >> suffix_bits ^ cell["cell"].to_numpy().view(np.uint64)
        ) << suffix_bits
        variants, sources = [], []
        for flips_used, suffix_masks in enumerate(masks):
            selected = np.bitwise_count(prefix_flips) == flips_used
            variants.append(
                np.bitwise_xor.outer(
                    (fingerprints ^ prefix_flips)[selected], suffix_masks
                ).ravel()
            )
            sources.append(np.repeat(fingerprints[selected], len(suffix_masks)))
        return _link_collisions(
            np.concatenate(variants), np.concatenate(sources), max_distance
        )

    return (
        prefixes.select("cell", "fingerprint")
        .groupBy("cell")
        .applyInArrow(link_cell, LINK_SCHEMA)
    )


def _link_collisions(
    variants: np.ndarray, sources: np.ndarray, max_distance: int
) -> pa.Table:
    """Pair each shared variant's source fingerprints with its nearest source and verify the pairs.

    Two fingerprints within ``max_distance`` share a variant that lies between them. The source
    nearest to that variant is within ``max_distance`` of both, so these pairs suffice to connect
    them.
    """
    sorted_variants = np.sort(variants)
    shared = np.unique(sorted_variants[1:][sorted_variants[1:] == sorted_variants[:-1]])
    if not len(shared):
        return build_star_links(shared.view(np.int64), shared.view(np.int64))
    shared_idx = np.searchsorted(shared[:-1], variants)
    is_collision = shared[shared_idx] == variants
    shared_idx = shared_idx[is_collision]
    sources = sources[is_collision]
    distances = np.bitwise_count(sources ^ shared[shared_idx]).astype(np.int64)
    nearest = np.full(len(shared), np.iinfo(np.int64).max)
    np.minimum.at(
        nearest, shared_idx, distances * len(sources) + np.arange(len(sources))
    )
    hubs = sources[nearest % len(sources)][shared_idx]
    is_match = np.bitwise_count(sources ^ hubs) <= max_distance
    is_match &= sources != hubs
    return build_star_links(
        sources[is_match].view(np.int64), hubs[is_match].view(np.int64)
    )
