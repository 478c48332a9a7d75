"""Small test corpora and assertion helpers. All text is synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable

import duckdb
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import create_map, lit
from tokenizers import Tokenizer

from kerbside.llm.tokens import tokenizer_file
from kerbside.schemas import LONG, STRING, build_schema
from kerbside.workspace import create_local_df
from tests.support import assert_same_rows, get_query_plan

DOCUMENT_SCHEMA = build_schema(doc_id=LONG, text=STRING, lang=STRING, source=STRING)

# Column names that the operators use internally, plus two that need quoting.
CONFLICTING_COLUMN_NAMES = (
    "row count copy name symbol position width identity keeper kept fingerprint cell root size "
    "origin block shard order epoch target luck grade words start gram host piece pool length ids "
    "digest salt document _lane _first a.b it`s"
).split()


def generate_text(
    seed: int, num_words: int, syllables: str = "ka lo mi ne su ta re vo"
) -> str:
    """Generate sentences of random words built from ``syllables``."""
    rng = random.Random(seed)
    syllable_pool = syllables.split()
    words = (
        "".join(rng.choices(syllable_pool, k=rng.randint(1, 4)))
        for _ in range(num_words)
    )
    return " ".join(word + "." * (i % 9 == 8) for i, word in enumerate(words))


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame from ``(doc_id, text)`` rows with optional ``lang`` and ``source``."""
    return create_local_df(
        spark, [(*row, None, None)[:4] for row in rows], DOCUMENT_SCHEMA
    )


def with_conflicting_columns(docs_df: DataFrame) -> DataFrame:
    extra_cols = [lit(i).alias(name) for i, name in enumerate(CONFLICTING_COLUMN_NAMES)]
    return docs_df.select(
        "*", *extra_cols, create_map(lit("k"), lit("v")).alias("tags")
    )


# Null, empty, blank and very long texts; null and duplicate IDs; exact duplicate rows.
EDGE_CASE_ROWS = [
    (1, None, None, None),
    (2, "", "aa", "north"),
    (3, " \t\n\v\f\r ", "aa", "north"),
    (4, generate_text(4, 30_000), "aa", "south"),
    (5, generate_text(5, 60), "aa", "south"),
    (5, generate_text(5, 60), "aa", "south"),
    (6, generate_text(6, 40), "bb", None),
    (6, generate_text(7, 40), None, "north"),
    (None, generate_text(8, 50), "bb", "west"),
    (None, generate_text(5, 60).upper(), "aa", "west"),
    (-9, "x" * 70_000, "aa", "west"),
    (
        2**62,
        "ÄÖ äö \u212a İ \u00a0\u2003 😀 e\u0301 \x00 MIT License",
        "bb",
        "\U0001f600",
    ),
]


def reference_token_ids(
    tokenizer_name: str, texts: Iterable[str | None]
) -> list[list[int]]:
    """Encode each full text with the tokenizers library and append the EOS token ID."""
    tokenizer = Tokenizer.from_file(tokenizer_file(tokenizer_name))
    tokenizer.encode_special_tokens = True
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids + [0]
        for text in texts
    ]


def assert_matches_sql(result_df: DataFrame, folder: str, sql: str) -> None:
    """Assert that the result's leading columns match ``sql`` run in DuckDB on the folder's tables."""
    with duckdb.connect() as connection:
        for table in ("documents", "conversations"):
            connection.read_parquet(f"{folder}/{table}.parquet").create_view(table)
        expected = connection.sql(sql).to_arrow_table()
    assert_same_rows(
        result_df.select(result_df.columns[: expected.num_columns]), expected
    )


def assert_no_python_udfs(df: DataFrame) -> None:
    plan = get_query_plan(df)
    for operator in (
        "Python",
        "InArrow",
        "InPandas",
        "CartesianProduct",
        "NestedLoopJoin",
    ):
        assert operator not in plan
