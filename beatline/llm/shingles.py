"""Word shingles as sorted 64-bit hashes."""

from __future__ import annotations

import numpy as np
import xxhash

MIX = np.uint64(0x9E3779B97F4A7C15)
SHIFT = np.uint64(32)


class WordHashes(dict):
    """Hashes of the words seen lately."""

    def __missing__(self, word: bytes) -> int:
        if len(self) > 200_000:
            self.clear()
        value = self[word] = xxhash.xxh3_64_intdigest(word)
        return value


WORDS = WordHashes()


def shingle_hashes(text: str | None, width: int) -> np.ndarray:
    """The distinct shingles of ``width`` words, A-Z in lower case, in the order of their hashes.

    The first byte of a hash falls with the shingle's length, so that long shingles, which
    texts seldom share by chance, come first.  A text with fewer words is one shingle; one
    without words has none.
    """
    words = (text or "").encode().lower().split()  # bytes: ASCII letters and white space only
    if not words:
        return np.empty(0, np.uint64)
    ids = np.fromiter(map(WORDS.__getitem__, words), np.uint64, len(words))
    sizes = np.fromiter(map(len, words), np.int64, len(words))
    if len(ids) < width:
        ids, sizes = (np.concatenate([x, np.zeros(width - len(x), x.dtype)]) for x in (ids, sizes))
    n = len(ids) - width + 1
    out, size = ids[:n], sizes[:n]
    for k in range(1, width):
        out = (out ^ (out >> SHIFT)) * MIX + ids[k:k + n]
        size = size + sizes[k:k + n]
    rank = (255 - np.minimum(size, 255)).astype(np.uint64) << np.uint64(56)
    return np.unique(rank | ((out ^ (out >> SHIFT)) * MIX >> np.uint64(8)))
