"""Words of one text and their hashes, computed on its UTF-8 bytes with numpy.

A fold table maps every byte to what it counts as: 0 ends a word, anything else belongs to one.
Hashes are 64 bits wide and depend only on the folded bytes, so every task computes the same.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

PIECE = 1 << 20
_BYTE_VALUES = np.random.Generator(np.random.PCG64(20210301)).integers(1, 2**63, 256, dtype=np.uint64)
_BYTE_VALUES[0] = 0
_BASE = 0x9E3779B97F4A7C13
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)


def lower_case() -> np.ndarray:
    """Every byte as itself, A-Z as a-z."""
    fold = np.arange(256, dtype=np.uint8)
    fold[65:91] += 32
    return fold


def letters_and_digits() -> np.ndarray:
    """Words of a-z, 0-9 and all non-ASCII characters; A-Z count as a-z."""
    fold = lower_case()
    fold[:48] = fold[58:65] = fold[91:97] = fold[123:128] = 0
    return fold


def between_spaces() -> np.ndarray:
    """Words of everything but ASCII white space; A-Z count as a-z."""
    fold = lower_case()
    fold[0] = 65  # NUL belongs to words; no other folded byte has this value
    fold[[9, 10, 11, 12, 13, 32]] = 0
    return fold


class Words(NamedTuple):
    folded: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray


def mixed(values: np.ndarray) -> np.ndarray:
    """A one-to-one scramble of 64-bit values, so that every bit depends on all others."""
    values = (values ^ (values >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    values = (values ^ (values >> np.uint64(29))) * np.uint64(0xC4CEB9FE1A85EC53)
    return values ^ (values >> np.uint64(32))


def _powers(base: int, n: int) -> np.ndarray:
    steps = np.full(n, base, np.uint64)
    steps[0] = 1
    return np.multiply.accumulate(steps)


_POWERS, _INVERSES = _powers(_BASE, PIECE), _powers(_BASE_INVERSE, PIECE)


def hashed_words(text: str | None, fold: np.ndarray) -> Words:
    """The words of a text; a null text has none. Memory beside the text grows with its words."""
    data = np.frombuffer((text or "").encode("utf-8", "replace"), np.uint8)
    folded = fold[data]
    edges = np.flatnonzero(np.diff(folded != 0, prepend=False, append=False))
    starts, ends = edges[::2], edges[1::2]
    hashes = np.empty(len(starts), np.uint64)
    first = 0
    while first < len(starts):  # pieces of whole words; only a word of over a piece's length exceeds it
        last = max(first + 1, int(np.searchsorted(ends, starts[first] + PIECE, "right")))
        begin, end = int(starts[first]), int(ends[last - 1])
        powers, inverses = (_POWERS, _INVERSES) if end - begin <= PIECE else (_powers(_BASE, end - begin), _powers(_BASE_INVERSE, end - begin))
        terms = _BYTE_VALUES[folded[begin:end]] * powers[: end - begin]
        at = starts[first:last] - begin
        hashes[first:last] = np.add.reduceat(terms, at) * inverses[at]
        first = last
    return Words(folded, starts, ends, mixed(hashes))


def window_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """A hash of every run of `length` consecutive values; none if there are fewer."""
    n = len(hashes) - length + 1
    if n <= 0:
        return np.empty(0, np.uint64)
    total = np.zeros(n, np.uint64)
    for k in range(length):
        total = total * np.uint64(_BASE) + hashes[k : k + n]
    return mixed(total)


def span_hashes(hashes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A hash of the values from each start to before its end, whatever stands around them."""
    n = len(hashes)
    powers, inverses = (_POWERS, _INVERSES) if n < PIECE else (_powers(_BASE, n + 1), _powers(_BASE_INVERSE, n + 1))
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(hashes * powers[:n], dtype=np.uint64)))
    return mixed((sums[ends] - sums[starts]) * inverses[starts] + (ends - starts).astype(np.uint64))


def shingle_set(text: str | None, fold: np.ndarray, length: int) -> np.ndarray:
    """The distinct word shingles of a text as sorted hashes; a shorter text is one shingle."""
    words = hashed_words(text, fold).hashes
    return np.unique(window_hashes(words, min(length, len(words)))) if len(words) else words


def ranges(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sorted ranges united where they touch or overlap."""
    if not len(starts):
        return starts, ends
    order = np.argsort(starts, kind="stable")
    starts, reach = starts[order], np.maximum.accumulate(ends[order])
    new = np.flatnonzero(np.concatenate(([True], starts[1:] > reach[:-1])))
    return starts[new], reach[np.concatenate((new[1:] - 1, [len(reach) - 1]))]
