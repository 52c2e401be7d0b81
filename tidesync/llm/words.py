"""Words of Arrow text columns as arrays, without a Python loop over words.

The text of a whole slice of documents is one byte buffer in Arrow.  Word
bounds come from masks over that buffer and word hashes from prefix sums, so
a task handles tens of megabytes a second and keeps only a few bytes a word.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Bytes that end a word: space, tab, line feed, vertical tab, form feed, carriage return.
SPACES = b" \t\n\v\f\r"
#: Rows in a slice, at most; hashes of shingles leave room for that many row numbers.
SLICE_ROWS = 2048
SLICE_BYTES = 4 << 20
#: ASCII punctuation, which ends a word where only letters and digits matter.
PUNCTUATION = b"!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~"
#: Distinct words that a task holds before it passes their counts on.
HELD = 1 << 20
#: Bits of a shingle's hash: 64 less those that number a slice's rows.
SHINGLE_BITS = 53

_STEP = 0x9E3779B97F4A7C15
_SPAN = 1 << 18
_SHINGLE_STEP = np.uint64(0xD6E8FEB86659FD93)


class Words(NamedTuple):
    """Words of a slice: a 64-bit hash each, their bytes' bounds, and the
    index of each row's first word (one more entry than there are rows)."""

    hash: np.ndarray
    start: np.ndarray
    end: np.ndarray
    row: np.ndarray


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values; a one-to-one map."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def _powers(n: int, base: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[:1] = 1
    return np.cumprod(out, dtype=np.uint64)


_POWERS = _powers(_SPAN, _STEP)
_INVERSES = _powers(_SPAN, pow(_STEP, -1, 1 << 64))
_BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64))
_LOWER_VALUES = _BYTE_VALUES.copy()
_LOWER_VALUES[65:91] = _BYTE_VALUES[97:123]


def slices(batches: Iterable[pa.RecordBatch], column: str, most: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches into slices of at most ``most`` text bytes and
    ``SLICE_ROWS`` rows; a longer text makes a slice of its own."""
    for batch in batches:
        if not batch.num_rows:
            continue
        ends = string_buffers(batch.column(column))[1][1:]
        row, done = 0, 0
        while row < batch.num_rows:
            to = int(np.searchsorted(ends, done + most, "right"))
            to = min(max(to, row + 1), row + SLICE_ROWS)
            yield batch.slice(row, to - row)
            row, done = to, int(ends[to - 1])


def string_buffers(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a text column and each row's bounds in them; nulls
    are empty."""
    if column.null_count:
        column = pc.fill_null(column, "")
    if not len(column):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    _, bounds, data = column.buffers()
    wide = pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type)
    offsets = np.frombuffer(bounds, np.int64 if wide else np.int32)[column.offset : column.offset + len(column) + 1]
    offsets = offsets.astype(np.int64)
    text = np.frombuffer(data, np.uint8) if data is not None else np.empty(0, np.uint8)
    return text[offsets[0] : offsets[-1]], offsets - offsets[0]


def split_words(column: pa.Array, lower: bool = True, breaks: bytes = SPACES) -> Words:
    """The words of each row: runs of bytes other than ``breaks``.

    With ``lower``, A to Z hash as a to z.  Word hashes are the same in every
    task and every run.
    """
    data, offsets = string_buffers(column)
    inner = np.ones(256, bool)
    inner[np.frombuffer(breaks, np.uint8)] = False
    inner = inner[data]
    first, last = inner.copy(), inner.copy()
    first[1:] &= ~inner[:-1]
    last[:-1] &= ~inner[1:]
    heads = offsets[:-1][offsets[:-1] < len(data)]
    first[heads] = inner[heads]
    tails = offsets[1:][offsets[1:] > 0] - 1
    last[tails] = inner[tails]
    start, end = np.flatnonzero(first), np.flatnonzero(last) + 1
    return Words(
        hash_spans(data, start, end, _LOWER_VALUES if lower else _BYTE_VALUES),
        start,
        end,
        np.searchsorted(start, offsets),
    )


def hash_spans(data: np.ndarray, start: np.ndarray, end: np.ndarray, values: np.ndarray = _BYTE_VALUES) -> np.ndarray:
    """A 64-bit hash of each span of bytes; spans are in order and apart."""
    out = np.empty(len(start), np.uint64)
    i = 0
    while i < len(start):
        base = start[i]
        j = max(i + 1, int(np.searchsorted(end, base + _SPAN, "right")))
        n = end[j - 1] - base
        up = _POWERS if n <= _SPAN else _powers(n, _STEP)
        sums = np.zeros(n + 1, np.uint64)
        np.cumsum(values[data[base : base + n]] * up[:n], out=sums[1:])
        down = _INVERSES[np.minimum(start[i:j] - base, _SPAN - 1)]
        out[i:j] = (sums[end[i:j] - base] - sums[start[i:j] - base]) * down
        i = j
    return mix(out)


def shingles(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles of ``size`` consecutive words of each row.

    A row with fewer words has its whole sequence as one shingle; a row
    without words has none.  Returns the shingles' hashes of ``SHINGLE_BITS``
    bits, sorted within each row, and the bounds of each row's part.
    """
    hashes, row = words.hash, words.row
    counts = np.diff(row)
    of_word = np.repeat(np.arange(len(counts), dtype=np.uint64), counts)
    whole = max(0, len(hashes) - size + 1)
    rolled = np.zeros(whole, np.uint64)
    for k in range(size):
        rolled = rolled * _SHINGLE_STEP + hashes[k : k + whole]
    inside = of_word[:whole] == of_word[size - 1 :] if whole else np.zeros(0, bool)
    parts, rows = [rolled[inside]], [of_word[:whole][inside]]
    for n in range(1, size):
        short = np.flatnonzero(counts == n)
        rolled = np.full(len(short), n, np.uint64)
        for k in range(n):
            rolled = rolled * _SHINGLE_STEP + hashes[row[short] + k]
        parts.append(rolled)
        rows.append(short.astype(np.uint64))
    keys = mix(np.concatenate(parts)) >> np.uint64(64 - SHINGLE_BITS)
    keys |= np.concatenate(rows) << np.uint64(SHINGLE_BITS)
    keys.sort()
    keys = keys[np.concatenate(([True], keys[1:] != keys[:-1]))] if len(keys) else keys
    starts = np.arange(len(counts), dtype=np.uint64) << np.uint64(SHINGLE_BITS)
    bounds = np.append(np.searchsorted(keys, starts), len(keys))
    return keys & np.uint64((1 << SHINGLE_BITS) - 1), bounds


def count_words(docs: DataFrame, text_col: str = "text", lower: bool = True, breaks: bytes = SPACES) -> DataFrame:
    """How often each word occurs in all texts: ``word`` (its hash as a signed
    number) and ``often``.  Tasks add up their own words before the shuffle."""

    def merged(held: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
        words, at = np.unique(np.concatenate([w for w, _ in held]), return_inverse=True)
        return words, np.bincount(at, np.concatenate([c for _, c in held]), len(words)).astype(np.int64)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[np.ndarray, np.ndarray]] = []
        for part in slices(batches, "text"):
            held.append(np.unique(split_words(part.column("text"), lower, breaks).hash, return_counts=True))
            if sum(len(w) for w, _ in held) > 2 * HELD:
                held = [merged(held)]
                if len(held[0][0]) > HELD:
                    yield _counted(*held.pop())
        if held:
            yield _counted(*merged(held))

    counted = docs.select(F.col(text_col).alias("text")).mapInArrow(run, "word long, often long")
    return counted.groupBy("word").agg(F.sum("often").alias("often"))


def _counted(words: np.ndarray, counts: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(words.view(np.int64)), pa.array(counts)], ["word", "often"])
