"""Append-only streaming outputs, written exactly once by Spark's file sink."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, when
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from kerbside.schemas import STRING, enforce_schema, build_schema

_ACCEPTED = "accepted"
_QUARANTINED = "quarantined"


@dataclass(frozen=True)
class FileOutput:
    """A Parquet folder. Readers use the sink's metadata log, so they see only committed batches."""

    path: str
    schema: StructType

    def writer(self, df: DataFrame) -> DataStreamWriter:
        """Return a stream writer that appends the columns of ``df`` declared in the schema."""
        return (
            enforce_schema(df, self.schema)
            .writeStream.format("parquet")
            .option("path", self.path)
        )

    def read(self, spark: SparkSession) -> DataFrame:
        """Read the rows of all committed batches."""
        return spark.read.schema(self.schema).parquet(self.path)


@dataclass(frozen=True)
class SplitOutput:
    """Two outputs, ``outcome=accepted`` and ``outcome=quarantined``, under one log.

    Both are written in one pass and committed together, so wherever the stream stops, a record is
    in exactly one of them or has not been read yet.
    """

    path: str
    accepted_schema: StructType
    quarantined_schema: StructType
    partition_by: tuple[str, ...] = ()

    def writer(self, df: DataFrame, condition: Column) -> DataStreamWriter:
        """Return a stream writer that accepts rows matching ``condition`` and quarantines the rest."""
        accepted_cols = self.accepted_schema.names
        quarantined_cols = self.quarantined_schema.names

        def nullify_if_unused(name: str) -> Column:
            if name in accepted_cols and name in quarantined_cols:
                return col(name)
            outcome = _ACCEPTED if name in accepted_cols else _QUARANTINED
            return when(col("outcome") == outcome, col(name)).alias(name)

        routed_df = df.withColumn(
            "outcome", when(condition, _ACCEPTED).otherwise(_QUARANTINED)
        )
        routed_df = routed_df.select(
            "outcome",
            *map(nullify_if_unused, dict.fromkeys(accepted_cols + quarantined_cols)),
        )
        writer = routed_df.writeStream.format("parquet").option("path", self.path)
        return writer.partitionBy("outcome", *self.partition_by)

    def accepted(self, spark: SparkSession) -> DataFrame:
        """Read the accepted rows."""
        return self._read(spark, _ACCEPTED, self.accepted_schema)

    def quarantined(self, spark: SparkSession) -> DataFrame:
        """Read the quarantined rows."""
        return self._read(spark, _QUARANTINED, self.quarantined_schema)

    def _read(self, spark: SparkSession, outcome: str, schema: StructType) -> DataFrame:
        df = spark.read.schema(build_schema(schema, outcome=STRING)).parquet(self.path)
        return enforce_schema(df.filter(col("outcome") == outcome), schema)
