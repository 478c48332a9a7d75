"""Encode text as token ids using a tokenizer file from the ``tokenizers`` library.

The library encodes little more than 1 MB/s, and most words in a corpus are repeats. When a
tokenizer is known to split on word boundaries, text is pre-split into fragments at those
boundaries. Each worker caches the encoded fragments and calls the library only on a cache miss.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from itertools import chain
from pathlib import Path
from string import ascii_letters

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from kerbside.llm.buffers import split_bytes, flatten_bytes

# Token ids in a binary column are packed little-endian unsigned 32-bit integers.
ID_TYPE = np.dtype("<u4")

# Per-worker cache limit, enough for roughly a million words.
_TOKEN_CACHE_BYTES = 40 << 20
_FRAGMENTS_PER_BATCH = 256

# Normalizer and pre-tokenizer pipelines for which no token can span a boundary returned by
# ``_find_fragment_boundaries``.
_WORD_SPLITTING_STEPS = (
    [{"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}],
    [
        {"type": "NFC"},
        {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
        {"type": "Lowercase"},
        {
            "type": "Split",
            "pattern": {
                "Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
            },
            "behavior": "Removed",
            "invert": True,
        },
        {"type": "ByteLevel", "add_prefix_space": False, "use_regex": False},
    ],
)

_BYTES = np.arange(256)
_IS_LETTER = np.isin(_BYTES, list(ascii_letters.encode()))
_IS_SPACE = np.isin(_BYTES, list(b" \t\n\v\f\r"))
# The UTF-8 encoding of every whitespace character starts with one of these bytes.
_MAY_BE_SPACE = (_BYTES <= 0x20) | np.isin(_BYTES, [0xC2, 0xE1, 0xE2, 0xE3])


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise RuntimeError(
            "set TOKENIZER_DIR to the folder that holds the tokenizer files"
        )
    return os.path.join(folder, name)


class DocumentEncoder:
    """Tokenizes documents on executors. Only the driver needs the file at ``path``.

    ``end_id`` is appended to every document, so null or empty text encodes to just that id. No
    other special tokens are added, and special-token strings in the input are treated as text.
    """

    def __init__(self, spark: SparkSession, path: str, end_id: int = 0) -> None:
        definition = Path(path).read_text(encoding="utf-8")
        self.end_id = end_id
        self.wordwise = _supports_word_splitting(json.loads(definition))
        # Workers reuse a broadcast value across tasks, so state that tasks add to it persists.
        self._worker_state = spark.sparkContext.broadcast({"definition": definition})

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the document boundary offsets."""
        state = self._worker_state.value
        if "glossary" not in state:
            state["glossary"] = _CachedTokenizer(state["definition"])
        data, offsets = flatten_bytes(texts)
        boundaries = (
            _find_fragment_boundaries(data, offsets)
            if self.wordwise
            else np.unique(offsets)
        )
        fragments = split_bytes(data, boundaries).dictionary_encode()
        encoded = state["glossary"].look_up(fragments.dictionary)
        id_bytes, id_byte_offsets = flatten_bytes(encoded.take(fragments.indices))
        doc_offsets = (
            id_byte_offsets[np.searchsorted(boundaries, offsets)] // ID_TYPE.itemsize
        )
        ids = np.insert(id_bytes.view(ID_TYPE), doc_offsets[1:], self.end_id)
        return ids, doc_offsets + np.arange(len(offsets))


class _CachedTokenizer:
    """A per-worker tokenizer that caches fragments and their ids in two compact Arrow arrays."""

    def __init__(self, definition: str) -> None:
        # Spark already runs a task on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.encode_special_tokens = True
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._fragments = self._ids = pa.array([], pa.binary())

    def look_up(self, unique_fragments: pa.Array) -> pa.Array:
        """Return the token ids of each unique fragment, encoding and caching any cache misses."""
        input_indices = (
            pc.index_in(self._fragments, unique_fragments).fill_null(-1).to_numpy()
        )
        hits = np.flatnonzero(input_indices >= 0)
        cache_indices = np.full(len(unique_fragments), -1)
        cache_indices[input_indices[hits]] = hits
        misses = unique_fragments.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._fragments) + np.arange(len(misses))
        self._fragments = pa.concat_arrays([self._fragments, misses])
        self._ids = pa.concat_arrays([self._ids, *self._encode(misses)])
        token_ids = self._ids.take(cache_indices)
        # Frequent fragments tend to be cached early, so evict the newest entries first.
        while self._fragments.nbytes + self._ids.nbytes > _TOKEN_CACHE_BYTES:
            num_retained = len(self._fragments) * 7 // 8
            self._fragments, self._ids = (
                self._fragments[:num_retained],
                self._ids[:num_retained],
            )
        return token_ids

    def _encode(self, fragments: pa.Array) -> Iterator[pa.Array]:
        for start in range(0, len(fragments), _FRAGMENTS_PER_BATCH):
            batch = fragments.slice(start, _FRAGMENTS_PER_BATCH).to_numpy(
                zero_copy_only=False
            )
            texts = [fragment.decode(errors="replace") for fragment in batch]
            results = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
            ids = [result.ids for result in results]
            offsets = np.cumsum([0, *map(len, ids)]) * ID_TYPE.itemsize
            yield split_bytes(np.fromiter(chain(*ids), ID_TYPE).view(np.uint8), offsets)


def _supports_word_splitting(definition: dict) -> bool:
    steps = []
    for component, steps_key in (
        ("normalizer", "normalizers"),
        ("pre_tokenizer", "pretokenizers"),
    ):
        if step := definition.get(component):
            steps += step.get(steps_key, [step])
    for step in steps:
        step.pop("trim_offsets", None)
    only_special = all(token["special"] for token in definition.get("added_tokens", []))
    return (
        only_special
        and not definition["model"].get("dropout")
        and steps in _WORD_SPLITTING_STEPS
    )


def _find_fragment_boundaries(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the byte offsets at which to split texts into fragments.

    Splits occur at text boundaries, before the last character of a whitespace run inside a text,
    and between an ASCII letter and a following ASCII non-letter.
    """
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[:-2] = _IS_SPACE[data[:-1]] & ~_MAY_BE_SPACE[data[1:]]
    is_boundary[offsets[1:] - 1] = False
    is_letter = _IS_LETTER[data]
    is_boundary[1:-1] |= is_letter[:-1] & ~is_letter[1:] & (data[1:] < 0x80)
    is_boundary[offsets] = True
    return np.flatnonzero(is_boundary)
