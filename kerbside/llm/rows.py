"""Row keys for documents, so that filters can decide what to keep without shuffling the text."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, struct, to_json, xxhash64

ROW_KEY_TYPE = "struct<doc_id: bigint, digest: bigint>"


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by the empty string."""
    return coalesce(col("text").cast("string"), lit(""))


def row_key(docs: DataFrame) -> Column:
    """Build the ``row`` key column: a struct of ``doc_id`` and a digest of all columns.

    The digest only needs to distinguish rows with duplicate or null ids. The key depends only on
    the row's contents, so it is stable across scans and task retries.
    """
    other_columns = (
        "`" + name.replace("`", "``") + "`" for name in docs.columns if name != "text"
    )
    digest = xxhash64("text", to_json(struct(*other_columns)))
    doc_id = col("doc_id").cast("bigint")
    return struct(doc_id.alias("doc_id"), digest.alias("digest")).alias("row")


def fetch_documents(keys: DataFrame, docs: DataFrame) -> DataFrame:
    """Join ``keys`` to ``docs`` on the row key, adding the matching row as a ``document`` struct."""
    keyed_docs = docs.select(row_key(docs), struct("*").alias("document"))
    return keys.join(keyed_docs.dropDuplicates(["row"]), "row")


def fetch_kept_documents(verdicts: DataFrame, docs: DataFrame) -> DataFrame:
    """Return one full row of ``docs`` for each row of ``verdicts`` where ``kept`` is true."""
    return fetch_documents(verdicts.filter("kept").select("row"), docs).select(
        "document.*"
    )
