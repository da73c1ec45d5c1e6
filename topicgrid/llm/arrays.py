"""Whole Arrow batches of text as numpy arrays: no Python object per word or byte.

Texts stay UTF-8 bytes laid end to end. Words are byte ranges, and the hash
of any range of bytes or words is read off one running sum.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text handled at once; the arrays made from them take about 30 times as much.
CHUNK_BYTES = 1 << 21
CHUNK_TEXTS = 1 << 16
WHITE_SPACE = b" \t\n\x0b\x0c\r"

_BASES = (0x9E3779B97F4A7C15, 0xD6E8FEB86659FD93)
_powers: dict[int, tuple[np.ndarray, np.ndarray]] = {}


def chunks(batch: pa.RecordBatch, text: str = "text") -> Iterator[pa.RecordBatch]:
    """The batch in slices of about CHUNK_BYTES of text, and CHUNK_TEXTS rows at most.

    A longer text is a slice of its own.
    """
    sizes = batch.column(text).cast(pa.binary())
    ends = np.cumsum(np.asarray(pc.fill_null(pc.binary_length(sizes), 0), dtype=np.int64))
    start = 0
    while start < batch.num_rows:
        before = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, before + CHUNK_BYTES, side="right")))
        stop = min(stop, start + CHUNK_TEXTS)
        yield batch.slice(start, stop - start)
        start = stop


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All texts end to end as bytes, and the n + 1 offsets between them. A null counts as empty."""
    texts = pc.fill_null(texts, "").cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def word_ranges(data: np.ndarray, offsets: np.ndarray,
                separators: bytes = WHITE_SPACE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First byte and end of every word, and the n + 1 word numbers at which the texts begin."""
    table = np.ones(256, bool)
    table[np.frombuffer(separators, np.uint8)] = False
    inside = table[data]
    before, after = np.zeros_like(inside), np.zeros_like(inside)
    before[1:], after[:-1] = inside[:-1], inside[1:]
    before[offsets[offsets < len(data)]] = False
    after[offsets[offsets > 0] - 1] = False
    starts = np.flatnonzero(inside & ~before)
    ends = np.flatnonzero(inside & ~after) + 1
    return starts, ends, np.searchsorted(starts, offsets)


def mix(hashes: np.ndarray) -> np.ndarray:
    """Spread 64-bit hashes evenly over all their bits."""
    hashes = (hashes ^ (hashes >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    hashes = (hashes ^ (hashes >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return hashes ^ (hashes >> np.uint64(32))


def _sums(values: np.ndarray, base: int) -> tuple[np.ndarray, np.ndarray]:
    """Running sums of the values times powers of a base, and the inverse powers."""
    n = len(values) + 1
    if base not in _powers or len(_powers[base][0]) < n:
        size = max(n, CHUNK_BYTES + 1)
        _powers[base] = tuple(
            np.concatenate(([np.uint64(1)], np.multiply.accumulate(np.full(size, b, np.uint64))))
            for b in (_BASES[base], pow(_BASES[base], -1, 1 << 64)))
    powers, inverse = _powers[base]
    sums = np.zeros(n, np.uint64)
    np.cumsum(values * powers[:n - 1], out=sums[1:])
    return sums, inverse


def range_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray, base: int = 0) -> np.ndarray:
    """A 64-bit hash of the values of each range; equal ranges hash alike wherever they stand."""
    sums, inverse = _sums(values, base)
    return (sums[ends] - sums[starts]) * inverse[starts]


def rolling_hashes(values: np.ndarray, size: int, base: int = 0) -> np.ndarray:
    """The hash of every `size` consecutive values."""
    sums, inverse = _sums(values, base)
    count = max(len(values) - size + 1, 0)
    return (sums[size:size + count] - sums[:count]) * inverse[:count]


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """One mixed 64-bit hash for each word."""
    return mix(range_hashes(data.astype(np.uint64) + np.uint64(1), starts, ends))


def over_chunks(step: Callable[[pa.RecordBatch], pa.RecordBatch | None],
                text: str = "text") -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """A function for mapInArrow that takes each batch chunk by chunk."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in chunks(batch, text):
                made = step(chunk)
                if made is not None and made.num_rows:
                    yield made
    return run
