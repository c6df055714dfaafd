"""Hashed words and shingles of texts, for use inside tasks.

Texts arrive as UTF-8 bytes. A-Z count as a-z, and words are what lies between
ASCII white space, which is how ``bytes.lower`` and ``bytes.split`` read them.
"""

from __future__ import annotations

import numpy as np
import xxhash

# Distinct words remembered per worker before the memory is started anew.
REMEMBERED_WORDS = 250_000
LONGEST_REMEMBERED = 64
MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class WordHashes(dict):
    """64-bit hash of each word, remembered for words met before."""

    def __missing__(self, word: bytes) -> int:
        value = xxhash.xxh3_64_intdigest(word)
        if len(word) <= LONGEST_REMEMBERED:
            if len(self) >= REMEMBERED_WORDS:
                self.clear()
            self[word] = value
        return value


_hashes = WordHashes()


def words(text: bytes | None) -> list[bytes]:
    return text.lower().split() if text else []


def hashed(tokens: list[bytes]) -> np.ndarray:
    return np.fromiter(map(_hashes.__getitem__, tokens), dtype=np.uint64, count=len(tokens))


def shingles(text: bytes | None, size: int) -> np.ndarray:
    """Sorted distinct hashes of the text's ``size``-word shingles.

    A shorter text is one shingle; a text without words has none.
    """
    h = hashed(words(text))
    if not len(h):
        return h
    size = min(size, len(h))
    last = len(h) - size + 1
    mixed = np.full(last, size, dtype=np.uint64)
    for i in range(size):
        mixed = (mixed ^ h[i:i + last]) * MULTIPLIER
        mixed ^= mixed >> np.uint64(29)
    return np.unique(mixed)
