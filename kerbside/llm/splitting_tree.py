"""Allocate source blocks to shards using a multivariate hypergeometric splitting tree.

The root holds every source's block quota and covers all shards. Each node samples the exact number
of blocks for the left half of its shards from its sources, without replacement, and assigns the
remainder to the right half. The leaves have the same distribution as if all blocks were uniformly
shuffled and split into equal shards, but only counts are processed.

The implementation uses only built-in Spark functions.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    ceil,
    col,
    collect_list,
    floor,
    greatest,
    inline,
    least,
    lit,
    pmod,
    sequence,
    shiftright,
    size,
    sort_array,
    sqrt,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from kerbside.functions.draws import uniform
from kerbside.functions.general import evaluate_once, integer_divide

# Each node is a single row. Above this count, sources are hashed into buckets, one tree per bucket.
SOURCES_PER_TREE = 256

# Number of tree levels between repartitions of the nodes.
_LEVELS_PER_STAGE = 6


def split_quotas(quotas: DataFrame, n_shards: int, seed: int) -> DataFrame:
    """Distribute ``source, quota`` rows across ``n_shards`` shards.

    Returns ``shard``, ``source``, and the shard's range of that source's blocks, which starts at
    ``first`` and has length ``blocks``. A source's ranges are disjoint and cover its quota exactly.
    Shard totals differ by at most one block per tree. ``quotas`` is evaluated twice.
    """
    quotas = quotas.filter(col("quota") > 0)
    n_trees = max(1, math.ceil(quotas.count() / SOURCES_PER_TREE))
    full_range = _block_range(col("source"), lit(0), col("quota"))
    nodes = (
        quotas.groupBy(pmod(xxhash64("source"), lit(n_trees)).alias("tree"))
        .agg(
            F.sum("quota").alias("total"),
            sort_array(collect_list(full_range)).alias("shares"),
        )
        .withColumns({"low": lit(0), "high": lit(n_shards)})
    )
    for level in range((n_shards - 1).bit_length()):
        if level and level % _LEVELS_PER_STAGE == 0:
            nodes = nodes.repartition("tree", "low")
        nodes = _split_nodes(nodes, n_shards, seed)
    return nodes.select(col("low").alias("shard"), inline("shares"))


def _block_range(source: Column, start: Column, n_blocks: Column) -> Column:
    start = start.cast("bigint")
    n_blocks = n_blocks.cast("bigint")
    return struct(
        source.alias("source"), start.alias("first"), n_blocks.alias("blocks")
    )


def _split_nodes(nodes: DataFrame, n_shards: int, seed: int) -> DataFrame:
    """Replace each node with its non-empty children. A leaf is its own right child."""
    low, high = col("low"), col("high")
    middle = shiftright(low + high, 1)

    def block_offset(shard: Column) -> Column:
        # Add a per-tree offset so that rounding does not favor the same shards in every tree.
        return integer_divide(
            col("total") * shard + pmod(xxhash64("tree"), lit(n_shards)), n_shards
        )

    def make_state(remaining: Column, draws_left: Column, drawn: Column) -> Column:
        return struct(
            remaining.alias("remaining"),
            draws_left.alias("wanted"),
            drawn.alias("drawn"),
        )

    def sample_source(state: Column, block_range: Column) -> Column:
        sample_key = xxhash64("tree", low, high, size(state.drawn))
        count = sample_hypergeometric(
            block_range.blocks, state.remaining, state.wanted, seed, sample_key
        )
        next_state = transform(
            array(count),
            lambda n_drawn: make_state(
                state.remaining - block_range.blocks,
                state.wanted - n_drawn,
                array_append(state.drawn, n_drawn),
            ),
        )
        return next_state[0]

    def make_child(start: Column, end: Column, range_fn) -> Column:
        ranges = F.filter(
            zip_with("shares", "drawn", range_fn),
            lambda block_range: block_range.blocks > 0,
        )
        return struct(start.alias("low"), end.alias("high"), ranges.alias("shares"))

    def left_range(block_range: Column, n_drawn: Column) -> Column:
        return _block_range(block_range.source, block_range.first, n_drawn)

    def right_range(block_range: Column, n_drawn: Column) -> Column:
        return _block_range(
            block_range.source,
            block_range.first + n_drawn,
            block_range.blocks - n_drawn,
        )

    initial_state = make_state(
        block_offset(high) - block_offset(low),
        block_offset(middle) - block_offset(low),
        array().cast("array<bigint>"),
    )
    children = array(
        make_child(low, middle, left_range), make_child(middle, high, right_range)
    )
    return (
        nodes.select(
            "*",
            evaluate_once(
                drawn=aggregate("shares", initial_state, sample_source).drawn
            ),
        )
        .select("tree", "total", inline(children))
        .filter(size("shares") > 0)
    )


def sample_hypergeometric(
    successes: Column, total: Column, draws: Column, seed: int, sample_key: Column
) -> Column:
    """Sample how many of ``successes`` items are in ``draws`` from ``total``, without replacement.

    Uses weighted reservoir sampling over the possible counts: each replaces the current choice with
    probability equal to its weight divided by the cumulative weight. Counts beyond nine standard
    deviations are skipped, as their probability is negligible at double precision. The result is
    deterministic for the given arguments.
    """
    failures = total - successes
    mean = draws * (successes / total)
    half_width = 9 * sqrt(mean * (failures / total)) + 12
    min_count = greatest(lit(0), draws - failures, floor(mean - half_width))
    max_count = least(successes, draws, ceil(mean + half_width))

    def make_state(weight: Column, cumulative_weight: Column, choice: Column) -> Column:
        return struct(
            weight.alias("weight"),
            cumulative_weight.alias("seen"),
            choice.alias("choice"),
        )

    def update_reservoir(state: Column, count: Column) -> Column:
        cumulative_weight = state.seen + state.weight
        is_selected = (
            uniform(seed, sample_key, count) * cumulative_weight <= state.weight
        )
        pmf_ratio = (
            (successes - count)
            / (count + 1)
            * ((draws - count) / (failures - draws + count + 1))
        )
        return make_state(
            state.weight * pmf_ratio,
            cumulative_weight,
            when(is_selected, count).otherwise(state.choice),
        )

    initial_state = make_state(lit(1.0), lit(0.0), min_count)
    return aggregate(
        sequence(min_count, max_count), initial_state, update_reservoir
    ).choice
