"""Sets of word shingles of whole texts, hashed straight from Arrow buffers.

A word is a run of bytes other than space and the control characters 9 to 13;
A-Z count as a-z.  A text's set holds a 64-bit hash of every distinct window of
``WINDOW`` words.  A text with fewer words has one element for its whole word
sequence; a text without words, or a null, has the empty set.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

WINDOW = 5
#: Texts are hashed in slices of about this many bytes, which bounds the working memory.
SLICE_BYTES = 1 << 20

_RANDOM = np.random.default_rng(20240229)
_BYTE_VALUES = _RANDOM.integers(1, 2**63, 256, dtype=np.uint64)
_BYTE_VALUES[ord("A"):ord("Z") + 1] = _BYTE_VALUES[ord("a"):ord("z") + 1]
#: 0 for white space, 1 for all other bytes: each run of one class other than 0 is a word.
_CLASSES = np.ones(256, dtype=np.uint8)
_CLASSES[[9, 10, 11, 12, 13, 32]] = 0
_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 2**64)
_WORD_BASE = np.uint64(0xD6E8FEB86659FD93)


def _mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit word."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xFF51AFD7ED558CCD)
    return x ^ (x >> np.uint64(29))


class _Powers:
    """Powers of one odd number and of its inverse modulo 2**64, grown on demand."""

    def __init__(self) -> None:
        self.up = self.down = np.ones(1, dtype=np.uint64)

    def grow(self, size: int) -> None:
        if len(self.up) < size:
            size = max(size, 2 * len(self.up))
            for name, base in (("up", _BASE), ("down", _BASE_INVERSE)):
                steps = np.full(size, base, dtype=np.uint64)
                steps[0] = 1
                setattr(self, name, np.cumprod(steps, dtype=np.uint64))


_POWERS = _Powers()


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts in one array, and the position where each begins (plus the end)."""
    column = column.fill_null("").cast(pa.large_string())
    _, offsets, data = column.buffers()
    starts = np.frombuffer(offsets, dtype=np.int64)[column.offset:column.offset + len(column) + 1]
    if data is None or len(starts) == 0:
        return np.zeros(0, dtype=np.uint8), np.zeros(len(column) + 1, dtype=np.int64)
    return np.frombuffer(data, dtype=np.uint8)[starts[0]:starts[-1]], starts - starts[0]


def span_hashes(data: np.ndarray, first: np.ndarray, last: np.ndarray, values: np.ndarray = _BYTE_VALUES) -> np.ndarray:
    """A hash of the bytes from each ``first`` to the ``last`` beside it, which is left out.

    ``values`` gives each byte's number in the hash; bytes with equal numbers count as equal.
    """
    _POWERS.grow(len(data) + 1)
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(values[data] * _POWERS.up[:len(data)], out=sums[1:])
    return _mix((sums[last] - sums[first]) * _POWERS.down[first])


def word_hashes(data: np.ndarray, starts: np.ndarray, values: np.ndarray = _BYTE_VALUES,
                classes: np.ndarray = _CLASSES) -> tuple[np.ndarray, np.ndarray]:
    """A hash of every word of the texts, and the index of each text's first word (plus the end)."""
    if len(data) == 0:
        return np.zeros(0, dtype=np.uint64), np.zeros(len(starts), dtype=np.int64)
    kind = classes[data]
    edge = np.zeros(len(data) + 1, dtype=bool)
    edge[starts] = True
    edge[1:-1] |= kind[1:] != kind[:-1]
    edge[0] = edge[-1] = True
    begins, ends = (kind > 0) & edge[:-1], (kind > 0) & edge[1:]
    first, last = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    return span_hashes(data, first, last, values), np.searchsorted(first, starts)


def text_parts(data: np.ndarray) -> Iterator[np.ndarray]:
    """Parts of at least SLICE_BYTES of a long text, each ending before white space; a shorter one as it is.

    No word is cut, so one without any white space stays whole.
    """
    at = 0
    while len(data) - at > SLICE_BYTES:
        stop = at + SLICE_BYTES
        while stop < len(data) and _CLASSES[data[stop:stop + 4096]].all():
            stop += 4096
        if stop >= len(data):
            break
        stop += int(np.argmin(_CLASSES[data[stop:stop + 4096]]))
        yield data[at:stop]
        at = stop
    yield data[at:]


def text_slices(starts: np.ndarray) -> Iterator[tuple[int, int]]:
    """Ranges of texts of about SLICE_BYTES each; a longer text stands alone."""
    at, count = 0, len(starts) - 1
    while at < count:
        stop = max(at + 1, int(np.searchsorted(starts, starts[at] + SLICE_BYTES, side="right")) - 1)
        yield at, min(stop, count)
        at = stop


def _windows(words: np.ndarray) -> np.ndarray:
    windows = np.zeros(max(0, len(words) - WINDOW + 1), dtype=np.uint64)
    for step in range(WINDOW):
        windows = windows * _WORD_BASE + words[step:step + len(windows)]
    return _mix(windows)


def _few_words(words: np.ndarray) -> np.ndarray:
    """The set of a text with fewer than WINDOW words."""
    whole = np.uint64(0)
    with np.errstate(over="ignore"):
        for word in words:
            whole = whole * _WORD_BASE + word
        return _mix(np.array([whole + np.uint64(len(words))] if len(words) else [], dtype=np.uint64))


def _long_text_set(data: np.ndarray) -> np.ndarray:
    """The set of one text that is hashed in parts, each of which goes on from the last words of the one before."""
    found, words = [], np.zeros(0, dtype=np.uint64)
    for part in text_parts(data):
        words = np.concatenate([words[-(WINDOW - 1):], word_hashes(part, np.array([0, len(part)]))[0]])
        found.append(np.unique(_windows(words)))
    windows = np.unique(np.concatenate(found))
    return windows if len(windows) else _few_words(words)


def shingle_sets(column: pa.Array) -> Iterator[np.ndarray]:
    """For each text in turn, the sorted distinct hashes of its word windows."""
    data, starts = text_bytes(column)
    for a, b in text_slices(starts):
        if starts[b] - starts[a] > SLICE_BYTES:
            yield _long_text_set(data[starts[a]:starts[b]])
            continue
        words, firsts = word_hashes(data[starts[a]:starts[b]], starts[a:b + 1] - starts[a])
        windows = _windows(words)
        for i in range(b - a):
            begin, end = int(firsts[i]), int(firsts[i + 1])
            yield np.unique(windows[begin:end - WINDOW + 1]) if end - begin >= WINDOW else _few_words(words[begin:end])
