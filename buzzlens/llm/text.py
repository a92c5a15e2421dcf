"""Words and hashes of many texts at once, as numpy arrays over their UTF-8 bytes.

A word is a run of bytes other than the six ASCII white-space characters
(space and U+0009 to U+000D).  Texts are handled in chunks of some hundred kilobytes, so
the memory a task needs does not depend on how many rows Spark hands it.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
CHUNK_BYTES = 1 << 18

_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True


def encoded(texts) -> list[bytes]:
    """UTF-8 bytes of each text; a null text counts as empty."""
    return [t if isinstance(t, bytes) else t.encode("utf-8", "replace") if isinstance(t, str)
            else b"" for t in texts]


def chunks(texts: list[bytes], limit: int = CHUNK_BYTES) -> Iterator[tuple[int, int]]:
    """Ranges of consecutive texts that hold at most ``limit`` bytes, or one longer text."""
    start = size = 0
    for i, text in enumerate(texts):
        if size and size + len(text) > limit:
            yield start, i
            start, size = i, 0
        size += len(text) + 1
    if start < len(texts):
        yield start, len(texts)


def slices(texts, rows: int = 500) -> Iterator:
    """The texts of a batch in parts, so that what is made of them at once stays small."""
    for lo in range(0, max(1, len(texts)), rows):
        yield texts[lo:lo + rows]


def joined(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """One byte array of the texts, with a line feed before each and at the end, and where
    each text's line feed is."""
    sizes = np.fromiter((len(t) + 1 for t in texts), np.int64, len(texts))
    return np.frombuffer(b"\n".join([b"", *texts, b""]), np.uint8), np.cumsum(sizes) - sizes


def word_bounds(buf: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First byte of each word, and the byte after its last."""
    space = np.ones(len(buf) + 2, np.int8)
    space[1:-1] = _SPACE[buf]
    edges = np.diff(space)
    return np.flatnonzero(edges == -1), np.flatnonzero(edges == 1)


def mixed(x: np.ndarray) -> np.ndarray:
    """Scatter 64-bit values so that every input bit reaches every output bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@cache
def _byte_values(seed: int) -> np.ndarray:
    return mixed(np.arange(1, 257, dtype=np.uint64) * np.uint64(2 * seed + 0x9E3779B97F4A7C15))


@cache
def _powers(seed: int, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd number modulo 2^64, and their inverses."""
    base = (0x5851F42D4C957F2D + 8 * seed) | 1
    inverse = pow(base, -1, 1 << 64)
    both = np.empty((2, size), np.uint64)
    for row, factor in zip(both, (base, inverse), strict=True):
        row[0], row[1:] = 1, factor
        np.cumprod(row, out=row)
    return both[0], both[1]


def range_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray,
                 seed: int) -> np.ndarray:
    """A 64-bit hash of ``values[start:end]`` for each range, from one running sum."""
    if not len(starts):
        return np.zeros(0, np.uint64)
    up, down = _powers(seed, 1 << max(12, int(len(values)).bit_length()))
    total = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * up[:len(values)], out=total[1:])
    return mixed((total[ends] - total[starts]) * down[starts])


def word_hashes(buf: np.ndarray, starts: np.ndarray, ends: np.ndarray, seed: int) -> np.ndarray:
    return range_hashes(_byte_values(seed)[buf], starts, ends, seed)


def gram_buckets(buf: np.ndarray, n: int, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash bucket of the ``n`` bytes that start at each position, and where these lie
    within one word and the white space that bounds it."""
    size = max(0, len(buf) - n + 1)
    wide, space = buf.astype(np.uint32), _SPACE[buf]
    wide[space] = 32
    code, crosses = wide[:size].copy(), np.zeros(size, bool)
    for k in range(1, n):
        code *= np.uint32(0x01000193)
        code += wide[k:k + size]
        if k < n - 1:
            crosses |= space[k:k + size]
    code ^= code >> np.uint32(15)
    code *= np.uint32(0x9E3779B1)
    return code >> np.uint32(32 - bits), ~crosses
