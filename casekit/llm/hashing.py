"""Array hashing of words and word shingles, for use inside Arrow batches.

Texts are handled as UTF-8 bytes.  A word is a run of bytes other than blank,
tab, line feed, vertical tab, form feed and carriage return; A-Z count as a-z.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np

BATCH_BYTES = 1 << 20
SPACES = b"\x20\x09\x0a\x0b\x0c\x0d"
BASE = 0x9E3779B97F4A7C15
BASE_INVERSE = pow(BASE, -1, 1 << 64)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the finaliser of splitmix64)."""
    values = values ^ (values >> np.uint64(30))
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(31)
    return values


BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(BASE))
LOWER_BYTE_VALUES = BYTE_VALUES.copy()
LOWER_BYTE_VALUES[ord("A"):ord("Z") + 1] = BYTE_VALUES[ord("a"):ord("z") + 1]
IS_SPACE = np.zeros(256, dtype=bool)
IS_SPACE[list(SPACES)] = True

_powers: dict[int, np.ndarray] = {}


def powers(base: int, count: int) -> np.ndarray:
    """The first ``count`` powers of ``base`` modulo 2**64, kept between calls."""
    known = _powers.get(base)
    if known is None or len(known) < count:
        known = np.full(max(count, BATCH_BYTES + 1), base, dtype=np.uint64)
        known[0] = 1
        np.multiply.accumulate(known, out=known)
        if len(known) <= 2 * BATCH_BYTES:
            _powers[base] = known
    return known[:count]


def in_pieces(texts: list[bytes]) -> Iterator[tuple[int, int]]:
    """Ranges of neighbouring texts of about ``BATCH_BYTES`` each, at least one text long."""
    start = size = 0
    for i, text in enumerate(texts):
        if size and size + len(text) > BATCH_BYTES:
            yield start, i
            start, size = i, 0
        size += len(text) + 1
    if start < len(texts):
        yield start, len(texts)


def encoded(texts: Iterable[str]) -> Iterator[tuple[slice, list[bytes]]]:
    """Neighbouring texts in UTF-8, about ``BATCH_BYTES`` at a time, and their places."""
    start, size, piece = 0, 0, []
    for i, text in enumerate(texts):
        data = text.encode()
        if piece and size + len(data) > BATCH_BYTES:
            yield slice(start, i), piece
            start, size, piece = i, 0, []
        piece.append(data)
        size += len(data) + 1
    if piece:
        yield slice(start, start + len(piece)), piece


def word_hashes(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash of every word in order, and the number of words of each text."""
    data = np.frombuffer(b" ".join([b"", *texts, b""]), dtype=np.uint8)
    space = IS_SPACE[data]
    edges = np.flatnonzero(space[1:] != space[:-1]) + 1
    starts, ends = edges[::2], edges[1::2]
    sums = LOWER_BYTE_VALUES[data]
    sums *= powers(BASE, len(data))
    np.cumsum(sums, out=sums)
    hashes = sums[ends - 1] - sums[starts - 1]
    hashes *= powers(BASE_INVERSE, len(data))[starts]
    bounds = np.cumsum([1, *(len(t) + 1 for t in texts)])
    return mix(hashes), np.diff(np.searchsorted(starts, bounds))


def shingle_hashes(words: np.ndarray, counts: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``width`` words, and how many each text has.

    A text of fewer words has its whole word sequence as its only run; a text
    without words has none.
    """
    firsts = np.concatenate([[0], np.cumsum(counts)[:-1]]).astype(np.int64)
    runs = np.where(counts >= width, counts - width + 1, np.minimum(counts, 1))
    total = max(0, len(words) - width + 1)
    rolled = np.zeros(len(words), dtype=np.uint64)
    for k in range(width):
        rolled[:total] += words[k:k + total] * np.uint64(pow(BASE, k + 1, 1 << 64))
    for i in np.flatnonzero((counts > 0) & (counts < width)):
        short = words[firsts[i]:firsts[i] + counts[i]]
        rolled[firsts[i]] = (short * powers(BASE, len(short) + 1)[1:]).sum() + np.uint64(counts[i])
    offsets = np.concatenate([[0], np.cumsum(runs)]).astype(np.int64)
    keep = np.repeat(firsts - offsets[:-1], runs) + np.arange(offsets[-1])
    return mix(rolled[keep]), runs
