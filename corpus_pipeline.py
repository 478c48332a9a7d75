"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``docs`` is the previous stage's output and
``sf_dir`` is the corpus directory. Every stage except the last preserves the columns of ``docs``.

    spark-submit corpus_pipeline.py CORPUS_FOLDER OUTPUT_FOLDER
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from kerbside.llm.corpus import CLEAN, Corpus
from kerbside.llm.exact_dedup import drop_exact_duplicates
from kerbside.llm.mixing import plan_mix
from kerbside.llm.packing import pack_documents
from kerbside.llm.quality_model import fit_quality_model, select_documents
from kerbside.llm.queries import (
    MIX_CONFIG,
    NEAR_DEDUP_OPTIONS,
    PACKING_TOKENIZER,
    SEQUENCE_CAPACITY,
)
from kerbside.llm.simhash import drop_near_duplicates
from kerbside.llm.tokens import DocumentEncoder, tokenizer_file
from kerbside.session import build_session
from kerbside.workspace import materialize


def keep_clean(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out low-quality and toxic documents using a classifier trained on the corpus ratings."""
    corpus = Corpus(spark, sf_dir)
    return select_documents(
        docs, fit_quality_model(corpus.documents(), corpus.ratings()), CLEAN
    )


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents by exact text, keeping the one with the largest ID."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop SimHash near-duplicates, keeping the smallest ID in each connected component."""
    return drop_near_duplicates(docs, **NEAR_DEDUP_OPTIONS)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample sources to their target weights. A document appears once per time it is sampled."""
    return plan_mix(docs, MIX_CONFIG).documents(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack documents into one row per chunk, with its token IDs and sequence position."""
    return pack_documents(
        docs,
        DocumentEncoder(spark, tokenizer_file(PACKING_TOKENIZER)),
        SEQUENCE_CAPACITY,
    )


STAGES = [
    ("quality_classifier", keep_clean),
    ("exact_dedup", remove_exact_copies),
    ("simhash_near_dedup", remove_near_copies),
    ("source_mixing", mix_sources),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the corpus, materializing each stage's output as Parquet."""
    docs = Corpus(spark, sf_dir).documents()
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "corpus", help="the folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="a new folder for the packed pieces")
    arguments = parser.parse_args()
    run(build_session("kerbside-corpus"), arguments.corpus).write.parquet(
        arguments.output
    )
