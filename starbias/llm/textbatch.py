"""Vectorised access to the texts of an Arrow batch: raw bytes, word hashes and shingles.

Words are maximal runs of bytes other than space and the ASCII controls tab to carriage
return. Hashes are 64-bit: a polynomial over random byte values, finished by a mixer.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

# Texts are hashed in pieces of about this many bytes, so work arrays stay small.
PIECE_BYTES = 1 << 20

_BASE = 0x9E3779B97F4A7C15
_BYTE_VALUES = np.random.default_rng(20240229).integers(1, 1 << 63, 256, dtype=np.uint64)
_IS_WORD = np.ones(256, dtype=bool)
_IS_WORD[[9, 10, 11, 12, 13, 32]] = False
# The same without punctuation: letters, digits and all bytes of other scripts.
IS_LETTER = np.array([b > 127 or chr(b).isalnum() for b in range(256)])
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


def mix(x: np.ndarray) -> np.ndarray:
    """A bijective 64-bit finaliser: close inputs get unrelated outputs."""
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    return x


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts and the n+1 offsets between them; null reads as empty."""
    if column.null_count:
        column = column.fill_null("")
    wide = pa.types.is_large_string(column.type)
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64 if wide else np.int32) if offsets else np.zeros(1, np.int32)
    offsets = offsets[column.offset:column.offset + len(column) + 1].astype(np.int64)
    raw = np.frombuffer(data, dtype=np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return raw[offsets[0]:offsets[-1]], offsets - offsets[0]


def pieces(offsets: np.ndarray, limit: int = PIECE_BYTES) -> Iterator[tuple[int, int]]:
    """Ranges of consecutive texts of about ``limit`` bytes; one long text stands alone."""
    lo, n = 0, len(offsets) - 1
    while lo < n:
        hi = int(np.searchsorted(offsets, offsets[lo] + limit, side="right")) - 1
        hi = min(max(hi, lo + 1), n)
        yield lo, hi
        lo = hi


class ByteHasher:
    """Hashes of any byte range of a buffer, from one running sum over the buffer."""

    _powers = _inverses = np.ones(0, np.uint64)

    def __init__(self, data: np.ndarray):
        n = len(data) + 1
        if len(ByteHasher._powers) < n:
            size = max(n, PIECE_BYTES + 1)
            steps = np.full(size, _BASE, np.uint64)
            steps[0] = 1
            powers = np.cumprod(steps, dtype=np.uint64)
            steps[1:] = pow(_BASE, -1, 1 << 64)
            inverses = np.cumprod(steps, dtype=np.uint64)
            if size <= 4 * PIECE_BYTES:
                ByteHasher._powers, ByteHasher._inverses = powers, inverses
        else:
            powers, inverses = ByteHasher._powers, ByteHasher._inverses
        self.inverses = inverses
        self.sums = np.zeros(n, np.uint64)
        np.cumsum(_BYTE_VALUES[data] * powers[:n - 1], dtype=np.uint64, out=self.sums[1:])

    def ranges(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self.sums[ends] - self.sums[starts]) * self.inverses[starts])


def word_spans(data: np.ndarray, offsets: np.ndarray,
               is_word: np.ndarray = _IS_WORD) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end byte of every word, and the number of words before each text."""
    inside = np.zeros(len(data) + 2, dtype=bool)
    inside[1:-1] = is_word[data]
    starts_at = inside[1:-1] & ~inside[:-2]
    ends_at = inside[1:-1] & ~inside[2:]
    # A word ends with its text, whatever the next text begins with.
    first = offsets[:-1][offsets[:-1] < offsets[1:]]
    last = offsets[1:][offsets[:-1] < offsets[1:]] - 1
    starts_at[first] |= inside[1:-1][first]
    ends_at[last] |= inside[1:-1][last]
    starts = np.flatnonzero(starts_at)
    return starts, np.flatnonzero(ends_at) + 1, np.searchsorted(starts, offsets)


def word_hashes(data: np.ndarray, offsets: np.ndarray,
                is_word: np.ndarray = _IS_WORD) -> tuple[np.ndarray, np.ndarray]:
    """A hash per word of all texts, and the n+1 word offsets between the texts."""
    starts, ends, words = word_spans(data, offsets, is_word)
    return ByteHasher(data).ranges(starts, ends), words


def ngram_hashes(words: np.ndarray, n: int) -> np.ndarray:
    """Hash of the n words from each position on; meaningless where fewer are left."""
    out = np.zeros(len(words), np.uint64)
    for k in range(n):
        shifted = words[k:] * np.uint64(2 * k + 3)
        out[:len(shifted)] = mix(out[:len(shifted)] ^ shifted)
    return out


def shingle_sets(data: np.ndarray, offsets: np.ndarray, n: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """Per text its sorted distinct n-word shingles, as one array with n+1 offsets.

    A text of 1 to n-1 words is one shingle of all its words; one without words has none.
    """
    words, at = word_hashes(data, offsets)
    counts = np.diff(at)
    text = np.repeat(np.arange(len(counts)), counts)
    grams = ngram_hashes(words, n)
    left = at[1:][text] - np.arange(len(words))
    whole = left >= n
    grams, text = grams[whole], text[whole]
    short = np.flatnonzero((counts > 0) & (counts < n))
    if len(short):
        one = np.array([ngram_hashes(words[at[i]:at[i + 1]], int(counts[i]))[0] for i in short], np.uint64)
        grams = np.concatenate([grams, mix(one + np.uint64(1))])
        text = np.concatenate([text, short])
    order = np.lexsort((grams, text))
    grams, text = grams[order], text[order]
    new = np.ones(len(grams), dtype=bool)
    new[1:] = (grams[1:] != grams[:-1]) | (text[1:] != text[:-1])
    grams, text = grams[new], text[new]
    return grams, np.searchsorted(text, np.arange(len(counts) + 1))
