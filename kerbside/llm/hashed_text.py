"""Feature hashing: encode text as sparse vocabulary, character-class and repetition features."""

from __future__ import annotations

from collections import Counter
from itertools import islice, repeat
from operator import eq
from string import ascii_lowercase, ascii_uppercase, digits, punctuation

import numpy as np
from xxhash import xxh32_intdigest

Features = tuple[np.ndarray, np.ndarray]

_TO_WORDS = bytes.maketrans(
    (ascii_uppercase + punctuation).encode(),
    (ascii_lowercase + " " * len(punctuation)).encode(),
)
# Map lowercase letters and non-ASCII bytes to "a", uppercase letters to "A" and digits to "0".
_TO_CHAR_CLASSES = bytes.maketrans(
    bytes(range(128, 256)) + (ascii_lowercase + ascii_uppercase + digits).encode(),
    b"a" * (128 + 26) + b"A" * 26 + b"0" * 10,
)
_REPEAT_KEYS = [
    xxh32_intdigest(f"repeated {unit}".encode()) for unit in ("word", "pair", "line")
]

# Prefix lengths used as stems, and the vocabulary size at which a stem has the weight of one word.
_STEM_BYTES, _STEM_SPAN_WORDS = (5, 7), 90

# Weight of the document-level ratio features relative to a single word feature.
_SHARE_SCALE = 16.0

# Minimum denominators for ratios, which would otherwise be noisy for short texts.
_LEAST_BYTES, _LEAST_WORDS = 200, 40


def hashed_features(text: bytes) -> Features:
    """Return the 32-bit feature keys and their values for a complete UTF-8 text."""
    words = text.translate(_TO_WORDS).split()
    keys, values = zip(
        _vocabulary_features(set(words)),
        _char_class_features(text),
        _repetition_features(text, words),
        strict=True,
    )
    return np.concatenate(keys), np.concatenate(values).astype(np.float32)


def _vocabulary_features(words: set[bytes]) -> Features:
    """Return binary word features (not length-normalized) and density-weighted stem features."""
    stems = Counter(
        [word[:size] for size in _STEM_BYTES for word in words if len(word) >= size]
    )
    stem_weight = (_STEM_SPAN_WORDS / max(len(words), _LEAST_WORDS)) ** 0.5
    density = np.minimum(stem_weight * np.fromiter(stems.values(), float), 2)
    keys = np.array(
        [*map(xxh32_intdigest, words), *map(xxh32_intdigest, stems, repeat(1))], int
    )
    values = np.append(np.ones(len(words)), density)
    # Set iteration order varies between processes, so sort to keep sums deterministic.
    order = np.argsort(keys)
    return keys[order], values[order]


def _char_class_features(text: bytes) -> Features:
    """Return features for the relative frequency of each character-class bigram."""
    char_classes = np.frombuffer(text.translate(_TO_CHAR_CLASSES), np.uint8).astype(
        np.int32
    )
    keys, counts = np.unique(
        char_classes[:-1] << 7 | char_classes[1:], return_counts=True
    )
    return keys, _SHARE_SCALE * np.sqrt(counts / max(len(text), _LEAST_BYTES))


def _repetition_features(text: bytes, words: list[bytes]) -> Features:
    """Return scaled ratios of consecutive repeated words, duplicate bigrams and duplicate lines."""
    lines = text.splitlines()
    dup_words = sum(map(eq, words, islice(words, 1, None)))
    dup_bigrams = max(0, len(words) - 1) - len(set(zip(words, islice(words, 1, None))))
    dup_line_bytes = sum(map(len, lines)) - sum(map(len, set(lines)))
    totals = [max(len(words), _LEAST_WORDS)] * 2 + [max(len(text), _LEAST_BYTES)]
    return np.array(_REPEAT_KEYS), _SHARE_SCALE * np.divide(
        [dup_words, dup_bigrams, dup_line_bytes], totals
    )
