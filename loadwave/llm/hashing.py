"""Word hashes of whole Arrow text columns, computed with numpy over the raw bytes.

A word is a maximal run of bytes other than space and the control characters tab
to carriage return. Texts are never cut: a long text only makes its slice longer.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes hashed at a time, which bounds the 64-bit work arrays.
BLOCK = 1 << 20
_BASE = 0x9E3779B97F4A7C15 | 1


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


_UP = _powers(_BASE, BLOCK + 1)
_DOWN = _powers(pow(_BASE, -1, 1 << 64), BLOCK + 1)
_WHITE = np.zeros(256, dtype=bool)
_WHITE[[0x20, *range(0x09, 0x0E)]] = True
_CODES = np.random.default_rng(20240607).integers(1, 1 << 63, 256, dtype=np.uint64)
_CODES[_WHITE] = 0
_FOLDED = _CODES.copy()
_FOLDED[65:91] = _CODES[97:123]


def mix(h: np.ndarray) -> np.ndarray:
    """A bijection of 64-bit values that spreads every bit (a finaliser of the SplitMix64 kind)."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a text column and the offsets of its rows in them; NULL is an empty text."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def word_hashes(texts: pa.Array, fold_case: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hashes of all words in order, and the offsets of each row's words in them."""
    data, offsets = text_bytes(texts)
    codes = _FOLDED if fold_case else _CODES
    solid = ~_WHITE[data]
    first = solid.copy()
    first[1:] &= ~solid[:-1]
    edges = offsets[:-1][np.diff(offsets) > 0]
    first[edges] = solid[edges]
    starts = np.flatnonzero(first)
    hashes = np.empty(len(starts), dtype=np.uint64)
    lo = 0
    while lo < len(starts):
        hi = max(lo + 1, int(np.searchsorted(starts, starts[lo] + BLOCK, side="right")) - 1)
        if hi >= len(starts) - 1 and len(data) - starts[lo] <= BLOCK:
            hi = len(starts)
        begin, end = starts[lo], starts[hi] if hi < len(starts) else len(data)
        n = end - begin
        up, down = (_UP, _DOWN) if n <= BLOCK else (_powers(_BASE, n), _DOWN)  # one word longer than a block
        at = starts[lo:hi] - begin
        hashes[lo:hi] = np.add.reduceat(codes[data[begin:end]] * up[:n], at) * down[at]
        lo = hi
    return mix(hashes), np.searchsorted(starts, offsets)


def slices(batch: pa.RecordBatch, column: str, most_bytes: int = 1 << 20) -> Iterator[pa.RecordBatch]:
    """The batch in runs of rows of about ``most_bytes`` of text; a longer text is a run of its own."""
    lengths = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    group = np.cumsum(lengths) // most_bytes
    cuts = [0, *(np.flatnonzero(np.diff(group)) + 1).tolist(), len(batch)]
    for lo, hi in zip(cuts[:-1], cuts[1:], strict=True):
        if hi > lo:
            yield batch.slice(lo, hi - lo)


def run_hashes(words: np.ndarray, offsets: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``length`` consecutive words inside a row, with the rows' offsets in them."""
    total = len(words)
    counts = np.maximum(np.diff(offsets) - length + 1, 0)
    out = np.concatenate([[0], np.cumsum(counts)])
    if total < length:
        return np.zeros(0, np.uint64), out
    mixed = np.zeros(total - length + 1, dtype=np.uint64)
    for k in range(length):
        mixed *= np.uint64(_BASE)
        mixed += words[k : total - length + 1 + k]
    at = np.arange(out[-1]) + np.repeat(offsets[:-1] - out[:-1], counts)
    return mix(mixed[at]), out
