"""64-bit hashes of words and word shingles for many texts at once, with NumPy.

Words are runs of characters other than ASCII white space (blank, tab to carriage
return); A-Z count as a-z.  All steps work on the bytes of the texts, without a
Python step for each word.
"""

from __future__ import annotations

import numpy as np

_RANDOM = np.random.default_rng(20240607)
_CODES = _RANDOM.integers(1, 2**63, 256, dtype=np.uint64)
_CODES[65:91] = _CODES[97:123]
_SPACE = np.zeros(256, bool)
_SPACE[[32, *range(9, 14)]] = True
_CODES[_SPACE] = 0
_BASE = 0x9E3779B97F4A7C15
_STEPS = np.array([pow(0xD6E8FEB86659FD93, k + 1, 2**64) for k in range(64)], np.uint64)

_powers = np.ones(1, np.uint64)
_inverses = np.ones(1, np.uint64)


def _tables(length: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the odd base and of its inverse modulo 2**64, up to ``length``."""
    global _powers, _inverses
    if len(_powers) < length:
        size = 1 << (length - 1).bit_length()
        for name, factor in (("_powers", _BASE), ("_inverses", pow(_BASE, -1, 2**64))):
            steps = np.full(size, factor, np.uint64)
            steps[0] = 1
            globals()[name] = np.multiply.accumulate(steps)
    return _powers, _inverses


def mix(h: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that all bits depend on all bits."""
    h = (h ^ (h >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(29))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(32))


def word_hashes(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words in order, and where each text's words start (one more entry than texts)."""
    packed = [t.encode("utf-8", "replace") for t in texts]
    data = np.frombuffer(b" ".join([b"", *packed, b""]), np.uint8)
    powers, inverses = _tables(len(data) + 1)
    space = _SPACE[data]
    edges = np.flatnonzero(space[1:] != space[:-1]) + 1
    starts, ends = edges[::2], edges[1::2]
    sums = np.cumsum(_CODES[data] * powers[: len(data)], dtype=np.uint64)
    hashes = mix((sums[ends - 1] - sums[starts - 1]) * inverses[starts]) if len(starts) else np.zeros(0, np.uint64)
    text_starts = 1 + np.concatenate([[0], np.cumsum([len(p) + 1 for p in packed])])
    return hashes, np.searchsorted(starts, text_starts)


def shingle_hashes(words: np.ndarray, width: int) -> np.ndarray:
    """Hashes of all windows of ``width`` words; empty when there are fewer words."""
    n = len(words) - width + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    total = np.zeros(n, np.uint64)
    for k in range(width):
        total += words[k : k + n] * _STEPS[k]
    return mix(total)


def slices(texts: list[str], limit: int = 1 << 20):
    """Ranges of texts that hold about ``limit`` characters each (a longer text stands alone)."""
    start = size = 0
    for i, text in enumerate(texts):
        if size and size + len(text) > limit:
            yield start, i
            start, size = i, 0
        size += len(text) + 1
    if start < len(texts):
        yield start, len(texts)
