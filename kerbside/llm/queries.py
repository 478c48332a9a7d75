"""Predefined queries over a :class:`~kerbside.llm.corpus.Corpus`, each taking ``(spark, folder)``.

Each query applies one operator with fixed parameters to a full table, and reduces the output to
counts and digests for comparing runs. Where a result, or its leading columns, can be expressed in
plain SQL, a constant next to the query holds the DuckDB equivalent.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    col,
    crc32,
    format_string,
    octet_length,
    sha2,
)

from kerbside.llm import chat, exact_dedup, licenses, packing, simhash, token_files
from kerbside.llm.corpus import CLEAN, Corpus
from kerbside.llm.language import fit_language_model, identify_languages
from kerbside.llm.mixing import MixConfig, cycling_weights, plan_mix
from kerbside.llm.quality_model import fit_quality_model, grade_documents
from kerbside.llm.quality_rules import evaluate_quality_by_host
from kerbside.llm.rows import row_key, text_or_empty
from kerbside.llm.tokens import ID_TYPE, DocumentEncoder, tokenizer_file
from kerbside.workspace import create_scratch_dir

MIX_CONFIG = MixConfig(cycling_weights((5, 2, 1)), budget=1.5, max_repeats=2)
NEAR_DEDUP_OPTIONS = {"shingle_words": 4, "max_distance": 4}
SEQUENCE_CAPACITY = packing.Capacity(tokens=2048)
STORAGE_TOKENIZER = "byte_bpe_50k.json"
PACKING_TOKENIZER = "word_bpe_49k.json"


def _load_texts(spark: SparkSession, folder: str) -> DataFrame:
    return Corpus(spark, folder).documents().select("doc_id", "text")


def _ids_crc32() -> Column:
    return crc32("ids").alias("ids_crc32")


def chat_examples(spark: SparkSession, folder: str) -> DataFrame:
    """Build one example per assistant turn, then reconstruct each conversation from them."""
    return chat.audit_examples(
        chat.expand_replies(Corpus(spark, folder).conversations())
    )


CONVERSATION_DIGESTS_SQL = """
    WITH turns AS (
        SELECT conv_id, turn, coalesce(role, '') AS role, coalesce(text, '') AS text
        FROM conversations
    ), joined AS (
        SELECT conv_id, count(*) AS n_turns,
            string_agg(role || chr(10) || text || chr(10), '' ORDER BY turn, role, text) AS whole,
            coalesce(string_agg(text, '' ORDER BY turn, text) FILTER (role = 'assistant'), '')
                AS loss
        FROM turns GROUP BY conv_id
    )
    SELECT conv_id, n_turns, sha256(whole) AS turns_sha256, length(loss) AS loss_chars,
        sha256(loss) AS loss_sha256
    FROM joined
"""


def license_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Return the licenses that each document mentions or quotes, and their positions."""
    docs = _load_texts(spark, folder)
    return licenses.summarize_licenses(docs, licenses.find_license_spans(docs))


_LOWERCASE_TEXT_SQL = "translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"

LICENSE_NAMES_SQL = rf"""
    WITH worded AS (
        SELECT row_number() OVER () AS line, doc_id,
            regexp_extract_all({_LOWERCASE_TEXT_SQL}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
        FROM documents
    ), phrases(label, phrase) AS (
        VALUES ('gpl', ['gnu', 'general', 'public', 'license']), ('apache', ['apache', 'license']),
            ('cc-by', ['cc', 'by']), ('mit', ['mit', 'license'])
    ), placed AS (
        SELECT line, unnest(words) AS word, generate_subscripts(words, 1) - 1 AS place FROM worded
    ), runs AS (
        SELECT line, word, place, list(word) OVER four AS run FROM placed
        WINDOW four AS (PARTITION BY line ORDER BY place ROWS BETWEEN CURRENT ROW AND 3 FOLLOWING)
    ), found AS (
        SELECT line, label, place FROM runs JOIN phrases ON word = phrase[1]
        WHERE run[:len(phrase)] = phrase
    )
    SELECT doc_id, len(words) AS n_words, count(place) AS n_base, min(place) AS first_word,
        max(place) AS last_word,
        coalesce(string_agg(DISTINCT label, ',' ORDER BY label), '') AS base_labels
    FROM worded LEFT JOIN found USING (line) GROUP BY line, doc_id, len(words)
"""


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Return the number of words each document contributes to a mix 1.5 times the corpus size.

    ``shards`` is a comma-separated list with the shard of each occurrence of the document.
    """
    docs = Corpus(spark, folder).documents().select("doc_id", "text", "source")
    return (
        plan_mix(docs, MIX_CONFIG)
        .account()
        .withColumn("shards", array_join("shards", ","))
    )


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate group."""
    groups = simhash.find_near_duplicates(
        _load_texts(spark, folder), **NEAR_DEDUP_OPTIONS
    )
    return groups.withColumn("fingerprint", format_string("%016x", "fingerprint")).drop(
        "row"
    )


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's exact-duplicate group and whether the document is kept."""
    docs = _load_texts(spark, folder)
    digest = sha2(exact_dedup.normalize_text(text_or_empty()), 256).alias("text_sha256")
    digests = docs.select(row_key(docs), digest).distinct()
    return exact_dedup.find_exact_duplicates(docs).join(digests, "row").drop("row")


EXACT_COPIES_SQL = f"""
    SELECT doc_id, max(doc_id) OVER equal AS keep_id, count(*) OVER equal AS group_size,
        row_number() OVER (equal ORDER BY doc_id DESC NULLS LAST) = 1 AS kept,
        sha256({_LOWERCASE_TEXT_SQL}) AS text_sha256
    FROM documents WINDOW equal AS (PARTITION BY {_LOWERCASE_TEXT_SQL})
"""


def stored_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Write the corpus as token files, then read back each document's offset and token ids."""
    path = f"{create_scratch_dir(spark, 'tokens')}/corpus"
    encoder = DocumentEncoder(spark, tokenizer_file(STORAGE_TOKENIZER))
    token_files.write_token_files(_load_texts(spark, folder), encoder, path)
    n_tokens = (octet_length("ids") / ID_TYPE.itemsize).cast("bigint").alias("n_tokens")
    stored = token_files.read_token_files(spark, path)
    return stored.select("doc_id", "start", n_tokens, _ids_crc32())


def document_grades(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's expected grade, probability of being clean and ``kept`` flag."""
    docs = _load_texts(spark, folder)
    model = fit_quality_model(docs, Corpus(spark, folder).ratings())
    return grade_documents(docs, model, CLEAN).drop("text")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language, training on two thirds; the rest are ``held_out``."""
    fold = crc32(col("doc_id").cast("string")) % 3
    docs = Corpus(spark, folder).documents()
    docs = docs.select("doc_id", fold.eqNullSafe(1).alias("held_out"), "text", "lang")
    model = fit_language_model(docs.filter(~col("held_out")))
    return identify_languages(docs.drop("lang"), model).drop("text")


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Pack the corpus into sequences and return the position of each document chunk."""
    docs = _load_texts(spark, folder)
    encoder = DocumentEncoder(spark, tokenizer_file(PACKING_TOKENIZER))
    chunks = packing.chunk_documents(docs, encoder, SEQUENCE_CAPACITY.longest_piece)
    chunk_digests = chunks.select("*", _ids_crc32()).drop("ids")
    return packing.assign_sequences(
        chunk_digests,
        SEQUENCE_CAPACITY,
        packing.estimate_pool_count(docs, SEQUENCE_CAPACITY),
    )


def host_rule_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's metrics, host verdict and ``kept`` flag, with ``source`` as host."""
    docs = Corpus(spark, folder).documents().select("doc_id", "text", "source")
    return evaluate_quality_by_host(docs, "source").select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "style_failed",
        "host_failure_rate",
        "host_verdict",
    )


TEXT_MEASURES_SQL = r"""
    WITH worded AS (
        SELECT row_number() OVER () AS line, doc_id, coalesce(text, '') AS whole,
            regexp_extract_all(whole, '[^\x20\x09-\x0D]+') AS words,
            [it FOR it IN split(whole, chr(10)) IF regexp_matches(it, '[^\x20\x09-\x0D]')] AS lines
        FROM documents
    ), placed AS (
        SELECT line, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM worded
    ), runs AS (
        SELECT line, place, list(word) OVER five AS run FROM placed
        WINDOW five AS (PARTITION BY line ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING)
    ), repeated AS (
        SELECT line, place FROM runs WHERE len(run) = 5
        QUALIFY count(*) OVER (PARTITION BY line, run) > 1
    ), covered AS (
        SELECT line, count(DISTINCT place + step) AS words FROM repeated, range(5) steps(step)
        GROUP BY line
    )
    SELECT doc_id, len(worded.words) AS n_words,
        length(regexp_replace(whole, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
        len(regexp_extract_all(whole, '[#*$%&|<>]')) AS n_symbols,
        len(lines) - len(list_distinct(lines)) AS n_dup_lines,
        coalesce(covered.words, 0) AS n_repeat_words,
        n_words < 10 OR 100 * n_repeat_words > 20 * n_words AS base_failed
    FROM worded LEFT JOIN covered USING (line)
"""
