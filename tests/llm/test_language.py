"""Tests for the byte network's gradients and its accuracy on held-out text."""

from __future__ import annotations

import zlib

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import lit

from kerbside.llm import queries
from kerbside.llm.byte_network import ByteNetwork
from kerbside.llm.language import fit_language_model, identify_languages
from tests.llm.support import EDGE_CASE_ROWS, documents, generate_text

# Three synthetic languages. The first two use the same letters in a different order.
SYLLABLES = {
    "aa": "ka lo mi ne su ta re vo",
    "bb": "akl oim ens uat erv o",
    "cc": "да но ми ре",
}


@pytest.fixture(scope="module")
def model(spark):
    langs = ["aa"] * 600 + ["bb", "cc"] * 12
    rows = [
        (i, generate_text(i, 40, SYLLABLES[lang]), lang) for i, lang in enumerate(langs)
    ]
    rows += [
        (None, "12345", "digits"),
        (None, None, "none"),
        (None, "unlabelled", None),
    ]
    return fit_language_model(documents(spark, rows), max_documents=30, steps=150)


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(1)
    filter_banks = tuple(rng.normal(size=(width, 256, 3)) for width in (1, 3))
    network = ByteNetwork(
        filter_banks, 0.2 * rng.normal(size=(6, 2)), rng.normal(size=2)
    )
    data = rng.integers(1, 6, 400).astype(np.uint8)
    labels = np.array([0, 1, 1])
    windows = network.windows(data, np.array([0, 150, 395]), np.array([400, 156, 400]))

    def compute_loss() -> float:
        return -np.log(network.probabilities(windows)[range(3), labels]).mean()

    parameters = [*filter_banks, network.output, network.bias]
    for parameter, gradient in zip(
        parameters, network.gradients(windows, labels), strict=True
    ):
        loss_before = compute_loss()
        delta = 1e-7 * rng.normal(size=parameter.shape)
        parameter += delta
        assert compute_loss() - loss_before == pytest.approx(
            (gradient * delta).sum(), rel=1e-3
        )


def test_identifies_rare_languages_and_scores_the_full_text(spark, model):
    texts = {
        lang: generate_text(999, 15, syllables) for lang, syllables in SYLLABLES.items()
    }
    rows = [(0, text, lang) for lang, text in texts.items()] + [
        (0, texts["cc"].upper(), "cc")
    ]
    rows.append(
        (
            0,
            generate_text(1, 2000) + " " + generate_text(2, 5000, SYLLABLES["bb"]),
            "bb",
        )
    )
    predictions = identify_languages(documents(spark, rows), model).collect()
    assert model.languages == tuple(SYLLABLES)
    assert [row.lang_pred for row in predictions] == [row.lang for row in predictions]
    assert 0.5 < predictions[-1].score < 0.8 < predictions[0].score <= 1


def test_edge_case_rows_are_undetermined_only_without_letters(odd_docs, model):
    docs_df = odd_docs.withColumns({"score": lit("old"), "lang_pred": lit(1)})
    result_df = identify_languages(docs_df, model)
    assert sorted(result_df.columns) == sorted(docs_df.columns)
    predictions = result_df.select("lang_pred", "score").collect()
    assert predictions[:3] == [("und", 0)] * 3 and len(predictions) == len(
        EDGE_CASE_ROWS
    )
    assert all(lang in SYLLABLES and 0 < score <= 1 for lang, score in predictions[3:])


def test_tolerates_invalid_utf8(spark, model):
    # The text is corrupted on purpose.
    corrupt_text = (
        lit(generate_text(1, 30).encode() + b" \xff\xc3").cast("string").alias("text")
    )
    assert (
        identify_languages(spark.range(1).select(corrupt_text), model).first().lang_pred
        == "aa"
    )


def test_without_labels_every_text_is_undetermined(spark):
    docs_df = documents(spark, [(1, "some text"), (2, "42", "aa")])
    result_df = identify_languages(docs_df, fit_language_model(docs_df))
    assert result_df.select("lang_pred", "score").collect() == [("und", 0)] * 2


def test_classifies_held_out_documents_without_label_leakage(
    spark, medium_folder, tmp_path
):
    docs_pdf = pd.read_parquet(f"{medium_folder}/documents.parquet")
    held_out = docs_pdf.doc_id.map(
        lambda doc_id: zlib.crc32(str(doc_id).encode()) % 3 == 1
    )
    docs_pdf.assign(lang=docs_pdf.lang.mask(held_out, "leaked")).to_parquet(
        tmp_path / "documents.parquet"
    )
    result_pdf = docs_pdf.merge(
        queries.document_languages(spark, str(tmp_path)).toPandas(), how="left"
    )
    assert result_pdf.held_out.tolist() == held_out.tolist()
    assert set(result_pdf.lang_pred) <= {*docs_pdf.lang, "und"}
    assert (result_pdf.lang_pred == result_pdf.lang)[held_out].mean() > 0.98
