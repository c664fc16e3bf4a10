"""Feature hashing of words and stems, computed on code points to avoid allocating a string per word."""

from __future__ import annotations

import numpy as np
from xxhash import xxh64_intdigest

# The feature space has 2 ** 26 entries, which bounds the size of any collected or broadcast feature array.
FEATURE_BITS = 26

_STEM_LENGTH = 5
_IS_ASCII_ALNUM = np.array([chr(code).isalnum() for code in range(128)])

# Multiply-shift hashing: a word's hash is the top bits of the dot product of its code points and these multipliers.
_HASH_MULTIPLIERS = np.array(
    [xxh64_intdigest(bytes([position])) | 1 for position in range(64)], np.uint64
)


def text_features(text: str) -> np.ndarray:
    """Return sorted, distinct hashes of the lowercased words, their stems, and stems shared by different words."""
    code_points = np.frombuffer(f" {text.lower()} ".encode("utf-32-le"), "<u4")
    is_alnum = _IS_ASCII_ALNUM.take(code_points, mode="clip")
    is_non_ascii = code_points > 127
    is_alnum[is_non_ascii] = np.strings.isalnum(code_points[is_non_ascii].view("<U1"))
    boundaries = np.flatnonzero(is_alnum[1:] != is_alnum[:-1])
    lengths = boundaries[1::2] - boundaries[::2]
    chars = code_points[is_alnum]
    starts = lengths.cumsum() - lengths

    prefix_sums = np.zeros(len(chars) + 1, np.uint64)
    positions = (np.arange(len(chars)) - starts.repeat(lengths)) & (
        len(_HASH_MULTIPLIERS) - 1
    )
    np.cumsum(_HASH_MULTIPLIERS[positions] * chars, out=prefix_sums[1:])

    def hash_spans(start: np.ndarray, length: np.ndarray | int) -> np.ndarray:
        return (prefix_sums[start + length] - prefix_sums[start]) >> (64 - FEATURE_BITS)

    words = hash_spans(starts, lengths)
    has_stem = lengths >= _STEM_LENGTH
    stem_word_pairs = _deduplicate_sorted(
        hash_spans(starts[has_stem], _STEM_LENGTH) << FEATURE_BITS | words[has_stem]
    )
    stems = stem_word_pairs >> FEATURE_BITS
    shared_stems = stems[1:][stems[1:] == stems[:-1]]
    # Flip a bit so that stem features do not collide with the identically spelled word.
    return _deduplicate_sorted(
        np.concatenate([words, stems ^ 1, shared_stems ^ 2]).astype(np.int32)
    )


def _deduplicate_sorted(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    return np.concatenate([values[:1], values[1:][values[1:] != values[:-1]]])
