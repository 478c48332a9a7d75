"""Chat formatting by prefix-target expansion: one training example per assistant turn.

An example is the conversation up to and including a reply, and only that reply is trainable. The
template renders a turn as ``<turn>ROLE<says>TEXT</turn>`` followed by a newline. Markers inside a
role or text are escaped by inserting a backslash after the ``<``, in addition to any already there.
This prevents marker injection, leaves other text unchanged and is reversible.

Conversations are processed in chunks (the ``part`` column) with a bounded number of turns, and
nearly all fit in one. An example has one row per chunk it spans, so no row or task has to hold the
entire example.

This module uses only built-in Spark functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_remove,
    array_size,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    count_if,
    desc,
    element_at,
    explode,
    get,
    isnotnull,
    isnull,
    least,
    length,
    lit,
    regexp_replace,
    sequence,
    sha2,
    size,
    sort_array,
    spark_partition_id,
    split,
    struct,
    substr,
    substring_index,
    transform,
    when,
)

from kerbside.functions.general import integer_divide
from kerbside.llm.rows import text_or_empty
from kerbside.operators.skew import skew_aware_join, with_running_aggregate
from kerbside.workspace import materialize

OPEN = "<turn>"
SAYS = "<says>"
CLOSE = "</turn>\n"
_MARKER_TAIL = r"(\\*+(?:turn|says|/turn)>)"

# Output size is quadratic in conversation length, so examples are spread across tasks in batches.
EXAMPLES_PER_BATCH = 16

TURNS_PER_CHUNK = 256


def escape(text: Column) -> Column:
    """Escape any template markers in ``text``."""
    return regexp_replace(text, "<" + _MARKER_TAIL, r"<\\$1")


def unescape(text: Column) -> Column:
    """Reverse :func:`escape`."""
    return regexp_replace(text, r"<\\" + _MARKER_TAIL, "<$1")


def expand_replies(
    turns: DataFrame,
    *,
    trainable_role: str = "assistant",
    keep_unanswered: bool = True,
    part_turns: int = TURNS_PER_CHUNK,
) -> DataFrame:
    """Format rows of ``conv_id, turn, role, text`` as training examples.

    Returns ``conv_id``, the zero-based ``example`` index, ``is_last`` (true for a conversation's
    final example), the formatted ``text`` of ``n_turns`` turns and its loss mask: ``loss_length``
    code points from offset ``loss_start``. The mask covers the reply text, excluding markers. With
    ``keep_unanswered``, a conversation that does not end in a reply gets a final example with an
    empty mask, so that no turn is dropped.

    Nothing is truncated. An example with more than ``part_turns`` turns spans multiple rows, indexed
    from 0 by ``part``. The row with ``ends_example`` set holds the reply; the rest have empty masks.

    Turns are ordered by ``turn`` with nulls last, then by role and text; duplicate rows are kept.
    A null role or text is treated as empty, and rows with a null ``conv_id`` form one conversation.
    Other columns are ignored, and empty input produces no examples.
    """
    if part_turns < 1:
        raise ValueError("a part must have room for a turn")
    role = coalesce(col("role").cast("string"), lit(""))
    turn = struct(
        isnull("turn"), "turn", role.alias("role"), text_or_empty().alias("text")
    )
    # Wrap the ID in a struct to make the join key null-safe.
    keyed_turns = turns.select(
        struct("conv_id").alias("conversation"), turn.alias("turn")
    )
    lengths = keyed_turns.groupBy("conversation").agg(count("*").alias("length"))
    long_conversations = materialize(
        lengths.filter(col("length") > part_turns), "long-conversations"
    )

    def join_long_conversations(how: str) -> DataFrame:
        return skew_aware_join(
            keyed_turns, long_conversations, "conversation", spread_by="turn", how=how
        )

    def format_chunks(chunks: DataFrame) -> DataFrame:
        return _format_turns(chunks, trainable_role, keep_unanswered)

    short_df = format_chunks(
        _chunk_short_conversations(
            join_long_conversations("left").filter(isnull("length"))
        )
    )
    long_df = format_chunks(
        _chunk_long_conversations(join_long_conversations("inner"), part_turns)
    )
    short_df = short_df.withColumns({"earlier": lit(0), "remaining": size("ends")})
    long_df = _with_example_counts(materialize(long_df, "conversation-parts"))

    fits_one_batch = col("remaining") <= EXAMPLES_PER_BATCH
    single_batch_df = short_df.filter(fits_one_batch).withColumn("first", lit(0))
    repartitioned_df = _distribute_example_batches(
        short_df.filter(~fits_one_batch).unionByName(long_df)
    )
    return _build_examples(single_batch_df.unionByName(repartitioned_df))


def _collect_sorted_turns() -> Column:
    return sort_array(collect_list("turn")).alias("turns")


def _chunk_short_conversations(turns: DataFrame) -> DataFrame:
    """Collect each conversation into a single chunk. The caller ensures that it fits."""
    grouped = turns.groupBy("conversation").agg(_collect_sorted_turns())
    return grouped.withColumns({"part": lit(0), "is_final": lit(True)})


def _chunk_long_conversations(turns: DataFrame, part_turns: int) -> DataFrame:
    """Rank the turns of long conversations with a distributed sort and split them into chunks."""
    partitioned = (
        turns.withColumn("stretch", spark_partition_id())
        .repartitionByRange("conversation", "turn", "stretch")
        .withColumns({"stretch": spark_partition_id(), "one": lit(1)})
    )
    partitioned = materialize(partitioned, "turn-order")
    ranked = with_running_aggregate(
        partitioned,
        "rank",
        "sum",
        "one",
        keys=["conversation"],
        order=["turn"],
        block=partitioned.stretch,
    )
    chunk_idx = integer_divide(coalesce("rank", lit(0)), part_turns)
    is_final = chunk_idx == integer_divide(col("length") - 1, part_turns)
    chunks = ranked.groupBy(
        "conversation", chunk_idx.alias("part"), is_final.alias("is_final")
    )
    return chunks.agg(_collect_sorted_turns())


def _format_turns(
    chunks: DataFrame, trainable_role: str, keep_unanswered: bool
) -> DataFrame:
    """Render each chunk's turns as ``pieces`` and list the 1-based positions that end an example."""

    def render_turn(turn: Column) -> Column:
        text = escape(turn["text"])
        rendered = concat(lit(OPEN), escape(turn["role"]), lit(SAYS), text, lit(CLOSE))
        loss_length = when(turn["role"] == trainable_role, length(text)).otherwise(0)
        return struct(rendered.alias("marked"), loss_length.alias("trainable"))

    def ends_example(position: Column) -> Column:
        is_reply = element_at("turns", position)["role"] == trainable_role
        is_last_turn = col("is_final") & (position == size("turns"))
        return is_reply | (lit(keep_unanswered) & is_last_turn)

    return chunks.select(
        "conversation",
        "part",
        transform("turns", render_turn).alias("pieces"),
        F.filter(sequence(lit(1), size("turns")), ends_example).alias("ends"),
    )


def _with_example_counts(chunks: DataFrame) -> DataFrame:
    """Add counts of examples that end before each chunk (``earlier``) or span it (``remaining``)."""
    num_examples = col("own")
    window = Window.partitionBy("conversation")
    counts = chunks.select("conversation", "part", size("ends").alias("own")).select(
        "conversation",
        "part",
        (F.sum(num_examples).over(window.orderBy("part")) - num_examples).alias(
            "earlier"
        ),
        F.sum(num_examples).over(window.orderBy(desc("part"))).alias("remaining"),
    )
    return chunks.join(counts.hint("merge"), ["conversation", "part"])


def _distribute_example_batches(chunks: DataFrame) -> DataFrame:
    """Explode chunks into example batches, trim each to the turns it needs, and repartition."""
    batch_starts = sequence(lit(0), col("remaining") - 1, lit(EXAMPLES_PER_BATCH))
    turns_needed = coalesce(
        _example_end(col("first") + EXAMPLES_PER_BATCH - 1), size("pieces")
    )
    return (
        chunks.filter("remaining > 0")
        .withColumn("first", explode(batch_starts))
        .withColumn("pieces", F.slice("pieces", 1, turns_needed))
        .repartition("conversation", "part", "first")
    )


def _example_end(example_idx: Column) -> Column:
    """Return the 1-based position of an example's last turn, or null if it is in a later chunk."""
    return get("ends", example_idx.try_cast("int"))


def _build_examples(batches: DataFrame) -> DataFrame:
    """Explode each batch into example rows, starting at the chunk-relative index ``first``."""
    example_idx = col("number")
    end = _example_end(col("number"))
    last_idx = least(col("first") + EXAMPLES_PER_BATCH, "remaining") - 1
    n_turns = coalesce(end, size("pieces"))
    return (
        batches.filter("remaining > 0")
        .withColumn("number", explode(sequence("first", last_idx)))
        .select(
            "conversation.conv_id",
            (col("earlier") + example_idx).alias("example"),
            (example_idx == col("remaining") - 1).alias("is_last"),
            "part",
            isnotnull(end).alias("ends_example"),
            n_turns.alias("n_turns"),
            array_join(F.slice("pieces.marked", 1, n_turns), "").alias("text"),
            coalesce(element_at("pieces", end)["trainable"], lit(0)).alias(
                "loss_length"
            ),
        )
        .withColumn("loss_start", length("text") - len(CLOSE) - col("loss_length"))
    )


def parse_turns(text: Column) -> Column:
    """Parse a formatted example into its original turns, as an array of ``role, text`` structs."""

    def parse_turn(rendered: Column) -> Column:
        role = substr(substring_index(rendered, SAYS, 1), lit(len(OPEN) + 1))
        content = substring_index(rendered, SAYS, -1)
        return struct(unescape(role).alias("role"), unescape(content).alias("text"))

    return transform(array_remove(split(text, CLOSE), ""), parse_turn)


def trainable_text() -> Column:
    """Return the unescaped text covered by an example's loss mask."""
    return unescape(substr("text", col("loss_start") + 1, "loss_length"))


def audit_examples(examples: DataFrame) -> DataFrame:
    """Compute checksums and counts to verify each conversation is complete and trained on once.

    Returns per ``conv_id``: ``n_turns`` and ``turns_sha256`` of the turns parsed from its last
    example (role and text, each followed by a newline); ``loss_chars`` and ``loss_sha256`` of
    all trainable text in order; ``formatted_chars`` across all its examples; and ``n_examples``.

    SHA-256 cannot be combined from partial hashes, so each conversation must fit in one string.
    """

    def concat_sorted(text: Column, sort_key: str, condition: Column) -> Column:
        entry = when(condition, struct(sort_key, text.alias("text")))
        return array_join(sort_array(collect_list(entry))["text"], "")

    is_last = col("is_last")
    transcript = col("said")
    is_single_chunk = col("ends_example") & (col("part") == 0)
    lines = transform(
        "turns", lambda turn: concat_ws("\n", turn.role, turn.text, lit(""))
    )
    # Only multi-chunk conversations need their text shuffled before hashing.
    digest = coalesce(
        F.max(when(is_single_chunk, sha2(transcript, 256))),
        sha2(concat_sorted(transcript, "part", is_last & ~is_single_chunk), 256),
    )
    return (
        examples.withColumn("turns", when(is_last, parse_turns(col("text"))))
        .withColumn("said", array_join(lines, ""))
        .groupBy("conv_id")
        .agg(
            F.sum(array_size("turns")).alias("n_turns"),
            digest.alias("turns_sha256"),
            concat_sorted(trainable_text(), "example", col("ends_example")).alias(
                "trained"
            ),
            F.sum(length("text")).alias("formatted_chars"),
            count_if("ends_example").alias("n_examples"),
        )
        .select(
            "conv_id",
            "n_turns",
            "turns_sha256",
            length("trained").cast("bigint").alias("loss_chars"),
            sha2("trained", 256).alias("loss_sha256"),
            "formatted_chars",
            "n_examples",
        )
    )
