"""Words and word windows of whole texts as 64-bit hashes.

Both word definitions of this package split on ASCII characters only, so
words can be found in the UTF-8 bytes of an Arrow batch at once, with numpy,
instead of one Python string per word. A word's hash is a polynomial over
its bytes, taken from running sums over the whole buffer.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_MULTIPLIER = np.uint64(0x9E3779B97F4A7C13)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C13, -1, 2**64))
_SLICE_BYTES = 1 << 19


def mix(values: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit value."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def _byte_codes(separators: set[int]) -> np.ndarray:
    """A random-looking code per byte, equal for A-Z and a-z; 0 separates."""
    lowered = np.arange(256, dtype=np.uint64)
    lowered[65:91] += np.uint64(32)
    codes = mix((lowered + np.uint64(1)) * _MULTIPLIER) | np.uint64(1)
    codes[sorted(separators)] = 0
    return codes


#: Words are runs of anything but ASCII white space.
SPACED = _byte_codes({0x20, *range(0x09, 0x0E)})
#: Words are runs of ASCII letters and digits and of characters beyond ASCII.
ALPHANUMERIC = _byte_codes(
    {*range(0x00, 0x30), *range(0x3A, 0x41), *range(0x5B, 0x61), *range(0x7B, 0x80)}
)

_ANY_BYTE = mix(np.arange(1, 257, dtype=np.uint64)) | np.uint64(1)

_powers = (np.ones(1, np.uint64), np.ones(1, np.uint64))


def _running_powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    global _powers
    if len(_powers[0]) < n:
        size = max(n, _SLICE_BYTES + 1)
        table = []
        for base in (_MULTIPLIER, _INVERSE):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            table.append(np.multiply.accumulate(steps))
        _powers = (table[0], table[1])
    return _powers


def byte_range_hashes(data: bytes, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The hash of each range of ``data``; equal bytes have equal hashes."""
    up, down = _running_powers(len(data) + 1)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_ANY_BYTE[np.frombuffer(data, np.uint8)] * up[: len(data)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * down[starts])


@dataclass(frozen=True)
class Words:
    """The words of a slice of texts: text ``i`` has the words
    ``bounds[i]:bounds[i + 1]`` and the bytes ``offsets[i]:offsets[i + 1]`` of
    ``data``; ``starts`` and ``ends`` are byte positions in ``data``."""

    data: np.ndarray
    offsets: np.ndarray
    bounds: np.ndarray
    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray


def hash_words(texts: pa.Array, codes: np.ndarray) -> Words:
    """The words of ``texts`` (null: no words) under the byte ``codes``."""
    texts = pc.fill_null(pc.cast(texts, pa.large_string()), "")
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    raw = texts.buffers()[2]
    data = np.frombuffer(raw, np.uint8)[offsets[0] : offsets[-1]] if raw else np.empty(0, np.uint8)
    offsets = offsets - offsets[0]
    n = len(data)
    values = codes[data]
    inside = np.zeros(n + 2, bool)
    inside[1:-1] = values != 0
    edge = np.zeros(n + 1, bool)
    edge[offsets] = True
    starts = np.flatnonzero(inside[1:-1] & (~inside[:-2] | edge[:-1]))
    ends = np.flatnonzero(inside[1:-1] & (~inside[2:] | edge[1:])) + 1
    up, down = _running_powers(n + 1)
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum(values * up[:n], out=sums[1:])
    hashes = mix((sums[ends] - sums[starts]) * down[starts])
    return Words(data, offsets, np.searchsorted(starts, offsets), hashes, starts, ends)


def windows(hashes: np.ndarray, length: int) -> np.ndarray:
    """The hash of every run of ``length`` consecutive words."""
    n = len(hashes) - length + 1
    if n <= 0:
        return np.empty(0, np.uint64)
    total = np.full(n, np.uint64(length))
    for k in range(length):
        total = total * _MULTIPLIER + hashes[k : k + n]
    return mix(total)


def shingles(hashes: np.ndarray, length: int) -> np.ndarray:
    """The sorted distinct windows of one text; a text with fewer words is
    one window of all of them, a text without words has none."""
    if not len(hashes):
        return np.empty(0, np.uint64)
    return np.unique(windows(hashes, min(length, len(hashes))))


def text_slices(
    batch: pa.RecordBatch, column: str = "text", max_bytes: int = _SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """``batch`` cut into runs of rows of at most ``max_bytes`` of text (or
    one longer row), which bounds the arrays built over a slice."""
    sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    begin, held = 0, 0
    for i, size in enumerate(sizes.tolist()):
        if i > begin and held + size > max_bytes:
            yield batch.slice(begin, i - begin)
            begin, held = i, 0
        held += size
    if begin < len(sizes):
        yield batch.slice(begin)
