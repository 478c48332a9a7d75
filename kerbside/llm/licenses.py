"""Licence scanning by n-gram matching and diagonal voting.

Documents are joined to templates on the hashes of their word n-grams. A match at word i of the
document and word j of the template votes for the diagonal i - j. An exact copy puts all its votes
on one diagonal; each inserted or deleted word shifts the remaining votes to an adjacent one. Nearby
diagonals are therefore merged, and the resulting candidate span is verified by its word-level edit
distance from the template.

Only built-in Spark functions are used. Only votes are shuffled, never full texts.
"""

from __future__ import annotations

import json
import math
import re
from collections.abc import Sequence
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_position,
    broadcast,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    explode,
    from_json,
    get,
    greatest,
    inline,
    lag,
    levenshtein,
    lit,
    max_by,
    min_by,
    regexp_count,
    regexp_extract_all,
    sequence,
    sort_array,
    struct,
    substr,
    transform,
    translate,
    when,
    xxhash64,
)

from kerbside.functions.general import evaluate_once
from kerbside.llm.license_templates import BASE_PHRASES, TEMPLATES, Template
from kerbside.llm.rows import row_key, text_or_empty
from kerbside.operators.skew import repeat_rows

# A word is a sequence of ASCII letters, digits and non-ASCII characters. Only A-Z is lowercased.
_SEPARATORS = r"\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F"
_WORD_PATTERN = f"[^{_SEPARATORS}]+"

# Limit on the total length of the templates, since they are broadcast.
MAX_TEMPLATE_CHARS = 4_000_000

# For word-level edit distance, each distinct template word is mapped to a code point from here up.
_FIRST_LETTER = 0x10000


def find_license_spans(
    docs: DataFrame,
    templates: Sequence[Template] = TEMPLATES,
    *,
    gram_words: int = 3,
    min_similarity: float = 0.8,
) -> DataFrame:
    """Find all exact and fuzzy matches of the templates in each document.

    Returns ``row`` (see :func:`~kerbside.llm.rows.row_key`), ``doc_id``, ``template``, ``label``,
    ``start_word`` (zero-based), ``end_word`` (exclusive), the matched ``words`` and ``similarity``
    (1 - edit distance / template length, in words). Matches of a template may overlap, but those
    whose starts differ by no more than its maximum edit distance are merged.

    Null and empty texts have no spans, and duplicate rows share one set of spans.
    """
    if sum(len(template.text) for template in templates) > MAX_TEMPLATE_CHARS:
        raise ValueError(
            f"the templates have more than {MAX_TEMPLATE_CHARS} characters"
        )
    compiled = [
        _compile_template(template, gram_words, min_similarity)
        for template in templates
    ]
    if not compiled or len({entry["template"] for entry in compiled}) < len(compiled):
        raise ValueError("there must be templates, and each needs a name of its own")
    spark = docs.sparkSession
    sizes = sorted({entry["gram_size"] for entry in compiled})
    matches = _document_grams(docs, sizes).join(
        broadcast(_template_grams(spark, compiled)), "gram"
    )
    return _verify_edit_distance(
        _merge_diagonals(_count_diagonal_votes(matches)),
        _table(spark, compiled, _TEMPLATE_FIELDS),
    )


_TEMPLATE_FIELDS = (
    "template string, label string, least_votes int, vocabulary array<string>, letters string,"
    " spelling string"
)
_GRAM_FIELDS = "template string, length int, slack int, place int, run array<string>, before string"


def _compile_template(
    template: Template, gram_words: int, min_similarity: float
) -> dict:
    words = re.findall(_WORD_PATTERN, template.text.encode().lower().decode())
    if not words:
        raise ValueError(f"the template {template.name} has no words")
    gram_size = min(gram_words, len(words))
    max_edits = math.floor(round(len(words) * (1 - min_similarity), 9))
    word_to_char = {
        word: chr(_FIRST_LETTER + i) for i, word in enumerate(dict.fromkeys(words))
    }
    return {
        "template": template.name,
        "label": template.label,
        "words": words,
        "gram_size": gram_size,
        "slack": max_edits,
        # Each edit invalidates at most ``gram_size`` of the template's n-grams.
        "least_votes": max(1, len(words) - gram_size + 1 - gram_size * max_edits),
        "vocabulary": list(word_to_char),
        "letters": "?" + "".join(word_to_char.values()),
        "spelling": "".join(word_to_char[word] for word in words),
    }


def _table(spark: SparkSession, records: list[dict], schema: str) -> DataFrame:
    """Build a DataFrame from a single JSON literal, so executors need no Python workers."""
    rows = from_json(lit(json.dumps(records)), f"array<struct<{schema}>>")
    return spark.range(1, numPartitions=1).select(inline(rows))


def _gram_hash(
    words: Column, start: Column, size: Column, sizes: Sequence[int]
) -> Column:
    def hash_ngram(n: int) -> Column:
        return xxhash64(*(get(words, start + offset) for offset in range(n)))

    return coalesce(*(when(size == n, hash_ngram(n)) for n in sizes), lit(0))


def _template_grams(spark: SparkSession, compiled_templates: list[dict]) -> DataFrame:
    ngrams = [
        {
            "template": entry["template"],
            "length": len(entry["words"]),
            "slack": entry["slack"],
            "place": position,
            "run": entry["words"][position : position + entry["gram_size"]],
            "before": entry["words"][position - 1] if position else None,
        }
        for entry in compiled_templates
        for position in range(len(entry["words"]) - entry["gram_size"] + 1)
    ]
    sizes = sorted({entry["gram_size"] for entry in compiled_templates})
    ngram_hash = _gram_hash(col("run"), lit(0), F.size("run"), sizes)
    return (
        _table(spark, ngrams, _GRAM_FIELDS).withColumn("gram", ngram_hash).drop("run")
    )


def _document_grams(docs: DataFrame, sizes: Sequence[int]) -> DataFrame:
    """Return one row per n-gram position and size. Codegen passes ``words`` without copying it."""
    lowercased = translate(text_or_empty(), ascii_uppercase, ascii_lowercase)
    words = regexp_extract_all(lowercased, lit(_WORD_PATTERN), 0)
    start, size = col("start"), col("size")
    return (
        docs.select(evaluate_once(row=row_key(docs), words=words))
        .withColumn("size", explode(lit(list(sizes))))
        .filter(F.size("words") >= size)
        .withColumn("start", explode(sequence(lit(0), F.size("words") - size)))
        .withColumn("gram", _gram_hash(col("words"), start, size, sizes))
    )


def _count_diagonal_votes(matches: DataFrame) -> DataFrame:
    """Count votes per diagonal. Only the first of consecutive matches carries the context words."""
    start, max_edits = col("start"), col("slack")
    diagonal = start - col("place")
    context_start = greatest(lit(0), diagonal - max_edits)
    context = F.slice("words", context_start + 1, col("length") + 2 * max_edits)
    continues_run = get("words", start - 1) == col("before")
    return (
        matches.select(
            "row",
            "template",
            "length",
            "slack",
            "start",
            diagonal.alias("diagonal"),
            context_start.alias("context_start"),
            when(continues_run, None).otherwise(context).alias("context"),
        )
        .groupBy("row", "template", "length", "slack", "diagonal", "context_start")
        .agg(
            count("*").alias("votes"),
            F.min("start").alias("first_hit"),
            F.max("start").alias("last_hit"),
            F.max("context").alias("context"),
        )
    )


def _merge_diagonals(diagonals: DataFrame) -> DataFrame:
    """Merge diagonals at most ``slack`` apart into bands and compute each band's candidate span."""
    diagonal = col("diagonal")
    votes = col("votes")
    window = Window.partitionBy("row", "template").orderBy(diagonal)
    is_band_start = diagonal - lag(diagonal).over(window) > col("slack")
    best_context = max_by(struct("context_start", "context"), struct(votes, -diagonal))
    start_diagonal = min_by(diagonal, struct("first_hit", -votes, diagonal))
    end_diagonal = max_by(diagonal, struct("last_hit", votes, diagonal))
    return (
        diagonals.withColumn("opens_band", is_band_start)
        .withColumn("band", count_if("opens_band").over(window))
        .groupBy("row", "template", "length", "slack", "band")
        .agg(
            F.sum(votes).alias("votes"),
            best_context.alias("strongest"),
            start_diagonal.alias("span_start"),
            (end_diagonal + col("length")).alias("span_end"),
        )
    )


def _verify_edit_distance(bands: DataFrame, templates: DataFrame) -> DataFrame:
    """Keep the bands whose words are within ``slack`` edits of their template."""
    context_start = col("strongest.context_start")
    start = greatest("span_start", context_start)
    span_length = greatest(lit(0), col("span_end") - start)
    words = F.slice("strongest.context", start - context_start + 1, span_length)

    def encode_word(word: Column) -> Column:
        return substr(
            "letters", array_position("vocabulary", word).cast("int") + 1, lit(1)
        )

    edit_distance = levenshtein(
        array_join(transform("words", encode_word), ""), "spelling"
    )
    return (
        bands.join(broadcast(templates), "template")
        .filter(col("votes") >= col("least_votes"))
        .withColumns({"start_word": start.cast("bigint"), "words": words})
        .select("*", evaluate_once(edits=edit_distance))
        .filter(col("edits") <= col("slack"))
        .select(
            "row",
            "row.doc_id",
            "template",
            "label",
            "start_word",
            (col("start_word") + F.size("words")).alias("end_word"),
            array_join("words", " ").alias("words"),
            (1 - col("edits") / col("length")).alias("similarity"),
        )
    )


def summarize_licenses(
    docs: DataFrame, spans: DataFrame, base_templates: Sequence[Template] = BASE_PHRASES
) -> DataFrame:
    """Aggregate the matched ``spans`` into one summary row per row of ``docs``.

    Returns ``doc_id`` and ``n_words``; for ``base_templates``, the span count ``n_base``, the
    minimum and maximum start positions ``first_word`` and ``last_word``, and ``base_labels``; and
    for all templates, ``labels`` and the highest similarity as ``score``. Labels are distinct,
    sorted and comma-separated. Documents without spans get empty labels, null starts and score 0.
    """
    is_base = col("template").isin([template.name for template in base_templates])
    base_start = when(is_base, col("start_word"))

    def concat_labels(label: Column) -> Column:
        return array_join(sort_array(collect_set(label)), ",")

    span_stats = spans.groupBy("row").agg(
        count(base_start).alias("n_base"),
        F.min(base_start).alias("first_word"),
        F.max(base_start).alias("last_word"),
        concat_labels(when(is_base, col("label"))).alias("base_labels"),
        concat_labels(col("label")).alias("labels"),
        F.max("similarity").alias("score"),
    )
    n_words = regexp_count(text_or_empty(), lit(_WORD_PATTERN)).cast("bigint")
    # Aggregate duplicate rows before the join to avoid hot join keys.
    row_counts = docs.groupBy(row_key(docs), n_words.alias("n_words")).count()
    summaries = row_counts.join(span_stats.hint("merge"), "row", "left")
    return (
        repeat_rows(summaries, "count")
        .select("row.doc_id", "n_words", *span_stats.columns[1:])
        .fillna({"n_base": 0, "base_labels": "", "labels": "", "score": 0.0})
    )
