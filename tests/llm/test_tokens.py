"""Tests that fragment-based encoding and token files match full-text tokenization."""

from __future__ import annotations

import json
import random
import zlib
from itertools import accumulate
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.errors import PythonException
from tokenizers import Tokenizer

from kerbside.llm import queries, token_files
from kerbside.llm.token_files import TokenFileLayout, compress_block, decompress_block
from kerbside.llm.tokens import ID_TYPE, DocumentEncoder, tokenizer_file
from tests.llm.support import (
    EDGE_CASE_ROWS,
    documents,
    reference_token_ids,
    generate_text,
)

TEXT_FRAGMENTS = [
    *"aZ7 \n\t\r.'!é\u00a0\u2003\u3000\u0085\x1c\u0301Σİ😀",
    "'s",
    "'LL",
    "  ",
    "<|endoftext|>",
]


def generate_random_texts(count: int) -> list[str]:
    rng = random.Random(4)
    return [
        "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randrange(12))) for _ in range(count)
    ]


def encode_per_document(encoder: DocumentEncoder, texts: list) -> list[list[int]]:
    ids, offsets = encoder.encode(pa.array(texts, pa.string()))
    return [doc_tokens.tolist() for doc_tokens in np.split(ids, offsets[1:-1])]


def storage_encoder(spark) -> DocumentEncoder:
    return DocumentEncoder(spark, tokenizer_file(queries.STORAGE_TOKENIZER))


@pytest.mark.parametrize("name", [queries.STORAGE_TOKENIZER, queries.PACKING_TOKENIZER])
def test_fragment_encoding_matches_full_text_encoding(spark, name):
    encoder = DocumentEncoder(spark, tokenizer_file(name))
    assert encoder.wordwise
    for texts in (
        generate_random_texts(20_000),
        [None, ""],
        [" "],
        generate_random_texts(100),
    ):
        assert encode_per_document(encoder, texts) == reference_token_ids(name, texts)


def test_unrecognized_tokenizer_falls_back_to_full_text_encoding(spark, tmp_path):
    config = json.loads(Path(tokenizer_file(queries.STORAGE_TOKENIZER)).read_text())
    config["pre_tokenizer"]["add_prefix_space"] = True
    (tmp_path / "other.json").write_text(json.dumps(config))
    encoder = DocumentEncoder(spark, f"{tmp_path}/other.json", end_id=9)
    expected_ids = (
        Tokenizer.from_file(f"{tmp_path}/other.json").encode("one,two\nthree").ids
    )
    assert not encoder.wordwise
    assert encode_per_document(encoder, ["one,two\nthree", None]) == [
        [*expected_ids, 9],
        [9],
    ]


@given(st.lists(st.integers(0, 2**32 - 1), min_size=1), st.sampled_from([1, 8]))
def test_block_compression_round_trips(values, plane_bits):
    frames = compress_block(np.array(values, ID_TYPE), plane_bits)
    assert len(frames) == max(1, -(-max(values).bit_length() // plane_bits))
    assert decompress_block(frames, len(values), plane_bits).tolist() == values


@pytest.mark.parametrize("plane_bits", [1, 8])
def test_documents_round_trip_across_chunks_files_and_tasks(
    uncoalesced, tmp_path, plane_bits
):
    texts = [generate_text(seed, seed % 50) for seed in range(200)]
    docs = documents(uncoalesced, list(enumerate(texts))[::-1])
    path = f"{tmp_path}/with space"
    layout = TokenFileLayout(block_ids=37, plane_bits=plane_bits, file_ids=500)
    token_files.write_token_files(docs, storage_encoder(uncoalesced), path, layout)
    expected = reference_token_ids(queries.STORAGE_TOKENIZER, texts)
    offsets = list(accumulate(map(len, expected), initial=0))

    def read_tokens(index_df=None):
        rows = token_files.read_token_files(uncoalesced, path, index_df).collect()
        return sorted(
            (i, start, np.frombuffer(ids, ID_TYPE).tolist()) for i, start, ids in rows
        )

    assert read_tokens() == list(zip(range(200), offsets, expected))
    subset_df = token_files.document_index(uncoalesced, path).where("doc_id % 45 = 44")
    assert read_tokens(subset_df) == [
        (i, offsets[i], expected[i]) for i in range(44, 200, 45)
    ]
    assert len(list(Path(path, "data").glob("*.planes"))) > 8


def test_edge_case_rows_are_stored_in_id_order_with_nulls_last(
    spark, odd_docs, tmp_path
):
    token_files.write_token_files(odd_docs, storage_encoder(spark), f"{tmp_path}/out")
    rows = (
        token_files.read_token_files(spark, f"{tmp_path}/out")
        .orderBy("start")
        .collect()
    )
    assert [row.doc_id for row in rows] == [
        -9,
        1,
        2,
        3,
        4,
        5,
        5,
        6,
        6,
        2**62,
        None,
        None,
    ]
    expected = reference_token_ids(
        queries.STORAGE_TOKENIZER, (text for _, text, *_ in EDGE_CASE_ROWS)
    )
    assert sorted(np.frombuffer(row.ids, ID_TYPE).tolist() for row in rows) == sorted(
        expected
    )
    with pytest.raises(FileExistsError):
        token_files.write_token_files(
            odd_docs, storage_encoder(spark), f"{tmp_path}/out"
        )


def test_reader_ignores_orphan_files_and_detects_corruption(spark, tmp_path):
    path = tmp_path / "out"
    token_files.write_token_files(
        documents(spark, [(1, "a b")]), storage_encoder(spark), str(path)
    )
    (file,) = (path / "data").glob("*.planes")
    # Simulate two faults: an orphan file from a lost task, and a bit flip in the last byte.
    (path / "data" / "000000-0000-lost.planes").write_bytes(b"half a file")
    assert len(token_files.read_token_files(spark, str(path)).collect()) == 1
    file.write_bytes(file.read_bytes()[:-1] + bytes([file.read_bytes()[-1] ^ 1]))
    with pytest.raises(PythonException, match="checksum"):
        token_files.read_token_files(spark, str(path)).collect()


def test_stored_tokens_query_returns_offsets_and_checksums(spark, small_folder):
    docs = pd.read_parquet(f"{small_folder}/documents.parquet").sort_values("doc_id")
    ids = reference_token_ids(queries.STORAGE_TOKENIZER, docs.text)
    checksums = [zlib.crc32(np.array(doc_tokens, ID_TYPE)) for doc_tokens in ids]
    expected = zip(
        docs.doc_id, accumulate(map(len, ids), initial=0), map(len, ids), checksums
    )
    assert sorted(queries.stored_tokens(spark, small_folder).collect()) == list(
        expected
    )
