"""Words and word shingles of texts as numpy arrays of 64-bit hashes.

Texts are UTF-8 bytes.  Words are runs of bytes other than the six ASCII white-space characters, with
A-Z lower-cased.  Everything here runs inside a task, on one text at a time.
"""

from __future__ import annotations

import numpy as np
import xxhash

SHINGLE_WORDS = 5
_LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))


def lower_bytes(text: bytes) -> bytes:
    """A UTF-8 text with A-Z lower-cased."""
    return text.translate(_LOWER)


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that any range of their bits can serve as a hash."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


def word_hashes(text: bytes) -> np.ndarray:
    """One 64-bit hash per word of the text, in order."""
    words = lower_bytes(text).split()
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def shingle_set(text: bytes, words: int = SHINGLE_WORDS) -> np.ndarray:
    """Sorted distinct hashes of the text's word shingles; a shorter text is one shingle, a blank one has none."""
    hashes = word_hashes(text)
    if not len(hashes):
        return hashes
    words = min(words, len(hashes))
    count = len(hashes) - words + 1
    total = np.full(count, words, np.uint64)
    for k in range(words):
        total *= np.uint64(0x9E3779B97F4A7C15)
        total += hashes[k:k + count]
    total = mix(total)
    total.sort()
    return total[np.concatenate([[True], total[1:] != total[:-1]])]
