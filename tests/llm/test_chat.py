"""Tests for prefix-target expansion, using synthetic conversations."""

from __future__ import annotations

import random
from collections import defaultdict

import pytest
from pyspark.sql.functions import col, lit, spark_partition_id

from kerbside.llm import chat, queries
from kerbside.schemas import LONG, STRING, build_schema
from kerbside.workspace import create_local_df
from tests.llm.support import (
    assert_matches_sql,
    assert_no_python_udfs,
    with_conflicting_columns,
)

TURN_SCHEMA = build_schema(conv_id=LONG, turn=LONG, role=STRING, text=STRING)


def conversation(spark, turns):
    return create_local_df(
        spark, [(1, i, *turn) for i, turn in enumerate(turns)][::-1], TURN_SCHEMA
    )


def parse_examples(examples_df):
    parsed_df = examples_df.select("*", chat.parse_turns(col("text")).alias("turns"))
    return (
        parsed_df.withColumn("trained", chat.trainable_text())
        .orderBy("example")
        .collect()
    )


def test_each_reply_yields_an_example_with_loss_on_that_reply_only(spark):
    turns = [
        ("system", "s"),
        ("user", "q"),
        ("assistant", "é😀"),
        ("assistant", "b"),
        ("user", "?"),
    ]
    first, second, unanswered = parse_examples(
        chat.expand_replies(conversation(spark, turns))
    )
    assert first.text == (
        "<turn>system<says>s</turn>\n<turn>user<says>q</turn>\n<turn>assistant<says>é😀</turn>\n"
    )
    assert second.text.startswith(first.text) and unanswered.text.startswith(
        second.text
    )
    loss_spans = [
        row.text[row.loss_start :][: row.loss_length]
        for row in (first, second, unanswered)
    ]
    assert loss_spans == ["é😀", "b", ""]
    assert [row.is_last for row in (first, second, unanswered)] == [False, False, True]
    assert (
        chat.expand_replies(conversation(spark, turns), keep_unanswered=False).count()
        == 2
    )
    assert chat.expand_replies(
        conversation(spark, turns[:2]), keep_unanswered=False
    ).isEmpty()


def test_random_marker_fragments_round_trip_in_long_conversation(spark):
    rng = random.Random(1)
    fragments = [
        "<",
        "\\",
        "turn>",
        "/turn>",
        "says>",
        "\n",
        "</turn>\n",
        "<says>",
        "$1",
        "a",
        "",
    ]

    def generate_marker_text() -> str:
        return "".join(rng.choices(fragments, k=rng.randrange(7)))

    turns = [
        (rng.choice(["assistant", generate_marker_text()]), generate_marker_text())
        for _ in range(150)
    ]
    turns.append(("assistant", "end"))
    examples = parse_examples(
        chat.expand_replies(with_conflicting_columns(conversation(spark, turns)))
    )
    reply_ends = [
        i for i, (role, _) in enumerate(turns, start=1) if role == "assistant"
    ]
    assert len(reply_ends) > 2 * chat.EXAMPLES_PER_BATCH
    assert [list(map(tuple, row.turns)) for row in examples] == [
        turns[:end] for end in reply_ends
    ]
    assert [row.trained for row in examples] == [
        turns[end - 1][1] for end in reply_ends
    ]
    assert [row.example for row in examples] == list(range(len(reply_ends)))


def test_escape_preserves_text_without_markers(spark):
    text = r"a\b <b> <\b> ### Assistant: turn> <turn"
    assert spark.range(1).select(chat.escape(lit(text))).first()[0] == text


def test_long_conversation_examples_are_distributed_across_partitions(uncoalesced):
    examples_df = chat.expand_replies(
        conversation(uncoalesced, [("assistant", "a")] * 400)
    )
    partition_counts = examples_df.groupBy(spark_partition_id()).count().collect()
    assert max(row["count"] for row in partition_counts) < 400 / 3


def skewed_turns(spark):
    """Create conversations about one or two chunks long, plus a long one with many sort-key ties."""
    rng = random.Random(2)
    roles = ["user", "assistant", None]
    rows = [
        (length, 1000 * i, rng.choice(roles), f"</turn> {i}")
        for length in range(1, 12)
        for i in range(length)
    ]
    rows += [(20, i, "user", "unanswered") for i in range(13)]
    rows += [(21, i, "user" if i else "assistant", "answered first") for i in range(13)]
    rows += [
        (
            None,
            rng.choice([None, 3, i]),
            rng.choice(roles),
            rng.choice([None, "é", "b"]),
        )
        for i in range(150)
    ]
    return create_local_df(spark, rng.sample(rows, len(rows)), TURN_SCHEMA)


@pytest.mark.parametrize("keep_unanswered", [True, False])
def test_reassembled_chunks_match_unchunked_examples(uncoalesced, keep_unanswered):
    turns_df = skewed_turns(uncoalesced)
    unchunked_df = chat.expand_replies(turns_df, keep_unanswered=keep_unanswered)
    chunked_df = chat.expand_replies(
        turns_df, keep_unanswered=keep_unanswered, part_turns=5
    )

    def reassemble_examples(rows):
        examples = defaultdict(lambda: ["", "", []])
        for row in sorted(rows, key=lambda row: row.part):
            example = examples[row.conv_id, row.example, row.is_last]
            assert row.part == len(example[2]) and not any(example[2])
            example[0] += row.text
            example[1] += row.text[row.loss_start :][: row.loss_length]
            example[2].append(row.ends_example)
        return {
            key: (text, loss_span, end_flags[-1])
            for key, (text, loss_span, end_flags) in examples.items()
        }

    chunks = chunked_df.collect()
    assert max(row.n_turns for row in chunks) == 5
    assert reassemble_examples(chunks) == reassemble_examples(unchunked_df.collect())
    assert set(chat.audit_examples(chunked_df).collect()) == set(
        chat.audit_examples(unchunked_df).collect()
    )


def test_skewed_conversation_is_split_across_rows_and_partitions(uncoalesced):
    turns_df = uncoalesced.range(30_000, numPartitions=8).selectExpr(
        "1L conv_id",
        "id turn",
        "IF(id = 29999, 'assistant', 'user') role",
        "'hello' text",
    )
    chunks_pdf = (
        chat.expand_replies(turns_df)
        .withColumn("task", spark_partition_id())
        .toPandas()
    )
    assert (
        chunks_pdf.n_turns.sum() == 30_000
        and chunks_pdf.n_turns.max() == chat.TURNS_PER_CHUNK
    )
    assert chunks_pdf.groupby("task").n_turns.sum().max() < 30_000 / 3


@pytest.mark.parametrize(
    "folder", ["small_folder", "odd_corpus", "empty_corpus"], indirect=True
)
def test_conversations_round_trip(spark, folder):
    result_df = queries.chat_examples(spark, folder)
    assert_matches_sql(result_df, folder, queries.CONVERSATION_DIGESTS_SQL)
    assert_no_python_udfs(result_df)
