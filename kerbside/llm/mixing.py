"""Weighted mixing of sources into shards that each reflect the overall source distribution.

1. A word budget is allocated to sources by weight, subject to a limit on repetitions.
2. Each source's documents are randomly ordered, repeated for each epoch and split into blocks of
   equal word count. The source's target determines its exact quota of blocks.
3. A :mod:`splitting tree <kerbside.llm.splitting_tree>` assigns each shard a range of every quota.
4. Shards take their disjoint ranges from a permutation of the blocks and shuffle them locally.

Documents are never split: each is assigned to the block containing its midpoint. Only built-in
Spark functions are used, and all randomness is derived from row hashes, so results are reproducible
regardless of partitioning. No step collects an entire source into a single task.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    floor,
    get,
    greatest,
    least,
    lit,
    pmod,
    regexp_count,
    sequence,
    sort_array,
    spark_partition_id,
    sqrt,
    struct,
    when,
    xxhash64,
)

from kerbside.functions.draws import DEFAULT_SEED, uniform
from kerbside.functions.general import lookup
from kerbside.llm.rows import fetch_documents, row_key, text_or_empty
from kerbside.llm.splitting_tree import split_quotas
from kerbside.operators.skew import skew_aware_join, repeat_rows, with_running_aggregate
from kerbside.workspace import materialize

# Adds a ``weight`` column to a DataFrame with one row per ``source`` and its ``source_size``.
WeightFunction = Callable[[DataFrame], DataFrame]

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Approximate number of rows per range when computing a source's running sum of document sizes.
_ROWS_PER_RANGE = 256

# A prime greater than any quota, so that multiplying by it permutes the block numbers.
_PRIME = 2**61 - 1


def named_weights(weights: Mapping[str, float], default: float = 0.0) -> WeightFunction:
    """Weight sources by name. Unlisted sources and the null source get ``default``."""
    weight = lookup(
        col("source"), {name: float(value) for name, value in weights.items()}
    )
    return lambda sources: sources.withColumn("weight", coalesce(weight, lit(default)))


def cycling_weights(weights: Sequence[float]) -> WeightFunction:
    """Assign ``weights`` round-robin to sources in code point order, with the null source last."""

    def assign_weights(sources: DataFrame) -> DataFrame:
        order = col("source").asc_nulls_last()
        helper_cols = {"part": spark_partition_id(), "one": lit(1)}
        partitioned = materialize(
            sources.repartitionByRange(order).withColumns(helper_cols), "source-order"
        )
        ranked = with_running_aggregate(
            partitioned,
            "rank",
            "sum",
            "one",
            keys=[],
            order=[order],
            block=partitioned.part,
        )
        weight_index = (coalesce("rank", lit(0)) % len(weights)).cast("int")
        weight = get(lit([float(value) for value in weights]), weight_index)
        return ranked.select(*sources.columns, weight.alias("weight"))

    return assign_weights


@dataclass(frozen=True)
class MixConfig:
    """Mix settings: sample ``budget`` x corpus words, each document up to ``max_repeats`` times."""

    weigh: WeightFunction
    budget: float = 1.0
    max_repeats: int = 1
    block_words: int = 4096
    shards: int = 64
    seed: int = DEFAULT_SEED

    def __post_init__(self) -> None:
        if self.budget < 0 or min(self.max_repeats, self.block_words, self.shards) < 1:
            raise ValueError(
                "the budget must not be negative, and the other figures at least 1"
            )


@dataclass(frozen=True)
class MixPlan:
    """The sampling and shard assignments for a mix, without document text.

    ``members`` has one row per document: ``row``, ``copy`` (its index among duplicate rows),
    ``size``, ``source_size`` and ``target``. ``draws`` has one row per sampled occurrence:
    ``row``, ``copy``, ``epoch``, ``block``, ``shard`` and its ``order`` within the shard.
    """

    members: DataFrame
    draws: DataFrame

    def account(self) -> DataFrame:
        """Return sampling statistics for each document.

        The columns are ``doc_id``, ``size``, ``source_size``, ``target``, ``taken`` (words sampled)
        and ``shards`` (the shard of each sampled occurrence).
        """
        doc_shards = self.draws.groupBy("row", "copy").agg(
            collect_list("shard").alias("shards")
        )
        shards = sort_array(coalesce("shards", array()))
        return self.members.join(
            doc_shards.hint("merge"), ["row", "copy"], "left"
        ).select(
            "row.doc_id",
            "size",
            "source_size",
            "target",
            (col("size") * F.size(shards)).alias("taken"),
            shards.alias("shards"),
        )

    def documents(self, docs: DataFrame) -> DataFrame:
        """Return the sampled rows of ``docs``, ordered by shard and shuffled within each shard."""
        sampled = fetch_documents(self.draws.select("row", "shard", "order"), docs)
        return sampled.orderBy("shard", "order").select("document.*")


def plan_mix(docs: DataFrame, config: MixConfig) -> MixPlan:
    """Plan how often each row of ``doc_id, text, source`` is sampled, and into which shards.

    Sizes are counted in words delimited by ASCII whitespace. Each source's sampled word count is
    within half a document of its target, and its documents' repeat counts differ by at most one.

    Null and empty texts have size 0. Null is treated as a regular source, and sources with no words
    or no weight get a target of 0. Duplicate rows count as separate documents, other columns are
    ignored, and empty input gives an empty mix.
    """
    size = regexp_count(text_or_empty(), lit(_WORD_PATTERN)).cast("bigint")
    # Wrap the source in a struct to make the join key null-safe.
    source_key = struct(col("source").cast("string").alias("source")).alias("origin")
    row_counts = docs.groupBy(row_key(docs), source_key, size.alias("size")).count()
    doc_sizes = materialize(repeat_rows(row_counts, "count").drop("count"), "mix-sizes")
    source_totals = doc_sizes.groupBy("origin.source").agg(
        F.sum("size").alias("source_size"), count("*").alias("source_rows")
    )
    weighted_sources = materialize(config.weigh(source_totals), "mix-sources")
    sources = _with_targets(weighted_sources, config).select(
        source_key,
        "source_size",
        "source_rows",
        "target",
        ceil(col("target") / config.block_words).alias("quota"),
    )
    members = skew_aware_join(
        doc_sizes, sources, "origin", spread_by=struct("row", "copy")
    )
    return MixPlan(
        members, _assign_shards(_assign_blocks(members, config), sources, config)
    )


def _with_targets(sources: DataFrame, config: MixConfig) -> DataFrame:
    """Add ``target`` word counts by water-filling, redistributing capped sources' excess budget."""
    weight = greatest(col("weight").cast("double"), lit(0.0))
    cap = col("source_size") * config.max_repeats
    words_per_weight, prev_num_capped = 0.0, None
    while True:
        is_capped = weight * words_per_weight > cap
        total_words, num_capped, capped_words, uncapped_weight = sources.agg(
            F.sum("source_size"),
            count_if(is_capped),
            F.sum(when(is_capped, cap).otherwise(0)),
            F.sum(when(~is_capped, weight)),
        ).first()
        if num_capped == prev_num_capped or not uncapped_weight:
            return sources.withColumn(
                "target", least(weight * words_per_weight, cap.cast("double"))
            )
        words_per_weight = max(
            words_per_weight,
            (config.budget * total_words - capped_words) / uncapped_weight,
        )
        prev_num_capped = num_capped


def _assign_blocks(members: DataFrame, config: MixConfig) -> DataFrame:
    """Return one row per document and ``epoch`` within the source's target, with its ``block``."""
    random_key, size = col("luck"), col("size")
    num_ranges = ceil(col("source_rows") / _ROWS_PER_RANGE)
    # Cap the range count at sqrt(rows) so the task that accumulates range totals also stays small.
    num_ranges = least(num_ranges, ceil(sqrt("source_rows")))
    doc_offsets = with_running_aggregate(
        members.withColumn("luck", uniform(config.seed, "row", "copy")),
        "before",
        "sum",
        "size",
        keys=["origin"],
        order=["luck", "row", "copy"],
        block=floor(random_key * num_ranges),
    )
    midpoint = col("epoch") * col("source_size") + coalesce("before", lit(0)) + size / 2
    return (
        doc_offsets.withColumn(
            "epoch", explode(sequence(lit(0), lit(config.max_repeats - 1)))
        )
        .filter(midpoint < col("target"))
        .withColumn("block", floor(midpoint / config.block_words))
    )


def _assign_shards(
    doc_blocks: DataFrame, sources: DataFrame, config: MixConfig
) -> DataFrame:
    """Assign each block to the shard whose range contains its permuted position in the source."""
    quotas = sources.select(col("origin").alias("source"), "quota")
    shard_mapping = repeat_rows(
        split_quotas(quotas, config.shards, config.seed), "blocks"
    ).select(
        col("source").alias("origin"),
        (col("first") + col("copy") - 1).alias("place"),
        "shard",
    )
    # Force a sort-merge join: the mapping grows with the corpus, but compresses so well that Spark
    # would otherwise broadcast it.
    shard_mapping = materialize(shard_mapping, "mix-places").hint("merge")
    shift = xxhash64(lit(config.seed), "origin")
    position = pmod(col("block").cast("decimal(17,0)") * _PRIME + shift, col("quota"))
    sort_key = uniform(config.seed, "shard", "row", "copy", "epoch")
    return (
        doc_blocks.withColumn("place", position.cast("bigint"))
        .join(shard_mapping, ["origin", "place"])
        .select("row", "copy", "epoch", "block", "shard", sort_key.alias("order"))
    )
