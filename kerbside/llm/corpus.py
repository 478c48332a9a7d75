"""Readers for the Parquet tables used by the built-in corpus queries."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

# Quality grades derived from the labels, ordered from worst to best.
JUNK, TOXIC, CLEAN = 0, 1, 2


@dataclass(frozen=True)
class Corpus:
    """Tables stored at ``<folder>/<name>.parquet``, each a single file or a directory."""

    spark: SparkSession
    folder: str

    def _table(self, name: str) -> DataFrame:
        return self.spark.read.parquet(f"{str(self.folder).rstrip('/')}/{name}.parquet")

    def documents(self) -> DataFrame:
        """Read the documents: ``doc_id``, ``text``, ``lang``, ``source`` and ``n_chars``."""
        return self._table("documents")

    def conversations(self) -> DataFrame:
        """Read the conversations, one row per turn: ``conv_id``, ``turn``, ``role``, ``text``."""
        return self._table("conversations")

    def ratings(self) -> DataFrame:
        """Return ``doc_id`` and a ``grade`` derived from the two flags in the ``labels`` table.

        Junk ranks lowest, then well-formed but toxic text, then clean text. A document is toxic
        only if explicitly flagged; if it is not and its quality is unknown, the grade is null.
        """
        grade = (
            when(col("quality") == 0, JUNK)
            .when(col("toxic") == 1, TOXIC)
            .when(col("quality") == 1, CLEAN)
        )
        return self._table("labels").select("doc_id", grade.alias("grade"))
