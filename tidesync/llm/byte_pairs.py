"""Byte-level subword ids by ranked merges, and the bytes back from the ids.

Spark cuts every text by the split pattern.  A task then looks at the words
of its partition: each distinct word is merged once, all of them side by side
in arrays, and documents are put together from the merged words.  Decoding
concatenates the pieces that the ids name.
"""

from __future__ import annotations

import base64
import hashlib
import os
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidesync.llm.words import hash_spans, mix, string_buffers

#: White space as Unicode defines it; Java's own class covers ASCII only.
_SPACE = r"\t-\r \u0085   -     　"
#: The split pattern that the rank files were made with, its white space spelt out.
SPLIT_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^" + _SPACE + r"\p{L}\p{N}]+"
    r"|[" + _SPACE + r"]+(?![^" + _SPACE + r"])|[" + _SPACE + r"]+"
)
#: Merged words that a task remembers before it starts afresh.
MEMORY = 1 << 19
#: Words put together at a time.
BLOCK = 1 << 20


class Ranks:
    """A vocabulary: its pieces by id, and for two ids that merge, the id of
    the merged piece."""

    def __init__(self, pieces: list[bytes]):
        by_piece = {p: i for i, p in enumerate(pieces)}
        self.size = len(pieces)
        self.byte_ids = np.array([by_piece[bytes([b])] for b in range(256)], np.int64)
        lengths = np.array([len(p) for p in pieces], np.int64)
        self.bounds = np.concatenate(([0], np.cumsum(lengths)))
        self.bytes = np.frombuffer(b"".join(pieces), np.uint8)
        pairs = [
            (by_piece[p[:k]] * self.size + by_piece[p[k:]], i)
            for i, p in enumerate(pieces)
            for k in range(1, len(p))
            if p[:k] in by_piece and p[k:] in by_piece
        ]
        # Open addressing: a pair sits at its hash or at the next free place.
        self.mask = (1 << (4 * len(pairs)).bit_length()) - 1
        self.keys = np.full(self.mask + 1, -1, np.int64)
        self.merged = np.full(self.mask + 1, self.size, np.int64)
        self.reach = 1
        keys = np.array([k for k, _ in pairs], np.int64)
        for (key, rank), at in zip(pairs, (mix(keys.astype(np.uint64)) & np.uint64(self.mask)).tolist()):
            step = 0
            while self.keys[(at + step) & self.mask] >= 0:
                step += 1
            self.keys[(at + step) & self.mask], self.merged[(at + step) & self.mask] = key, rank
            self.reach = max(self.reach, step + 1)

    def merge_rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The id that each pair merges to, which is also its rank; ``size``
        for pairs that do not merge."""
        key = left * self.size + right
        at = (mix(key.astype(np.uint64)) & np.uint64(self.mask)).astype(np.int64)
        out = np.full(len(key), self.size, np.int64)
        open_ = np.arange(len(key))
        for _ in range(self.reach):
            there = self.keys[at[open_]]
            hit = there == key[open_]
            out[open_[hit]] = self.merged[at[open_[hit]]]
            open_ = open_[~hit & (there >= 0)]
            if not len(open_):
                break
            at[open_] = (at[open_] + 1) & self.mask
        return out


def read_ranks(path: str) -> list[bytes]:
    """Pieces of a rank file (base64 piece and rank on each line), by rank."""
    with open(path, "rb") as lines:
        ranked = sorted((int(rank), base64.b64decode(piece)) for piece, rank in map(bytes.split, lines))
    return [piece for _, piece in ranked]


def merge_words(data: np.ndarray, bounds: np.ndarray, ranks: Ranks) -> tuple[np.ndarray, np.ndarray]:
    """Ids of every word, and each word's bounds in them.

    In each round every unfinished word merges the places of its lowest rank,
    from the left and without overlap, which is what merging them one by one
    gives: a merge never makes a pair of a lower or equal rank.
    """
    n = len(bounds) - 1
    ids = ranks.byte_ids[data]
    word = np.repeat(np.arange(n), np.diff(bounds))
    done_ids, done_words = [], []
    while len(ids):
        rank = np.full(len(ids), ranks.size, np.int64)
        same = np.flatnonzero(word[1:] == word[:-1])
        rank[same] = ranks.merge_rank(ids[same], ids[same + 1])
        first = np.flatnonzero(np.concatenate(([True], word[1:] != word[:-1])))
        lowest = np.repeat(np.minimum.reduceat(rank, first), np.diff(np.append(first, len(ids))))
        over = lowest == ranks.size
        done_ids.append(ids[over])
        done_words.append(word[over])
        at = (rank == lowest) & ~over
        # In a run of neighbouring places (as in "aaaa"), every second one merges.
        runs = np.flatnonzero(at)
        begins = np.concatenate(([True], np.diff(runs) != 1)) if len(runs) else np.zeros(0, bool)
        place = np.arange(len(runs))
        since = place - np.maximum.accumulate(np.where(begins, place, 0))
        runs = runs[since % 2 == 0]
        ids = ids.copy()
        ids[runs] = rank[runs]
        keep = ~over
        keep[runs + 1] = False
        ids, word = ids[keep], word[keep]
    all_ids, all_words = np.concatenate([*done_ids, ids]), np.concatenate([*done_words, word])
    order = np.argsort(all_words, kind="stable")
    return all_ids[order].astype(np.uint32), np.searchsorted(all_words[order], np.arange(n + 1))


def gather(data: np.ndarray, start: np.ndarray, length: np.ndarray) -> np.ndarray:
    """The parts of ``data`` from each start on, one after another."""
    ends = np.cumsum(length)
    at = np.arange(ends[-1] if len(ends) else 0) + np.repeat(start - (ends - length), length)
    return data[at]


class Memory:
    """Merged words of one task, found by their hashes."""

    def __init__(self, ranks: Ranks):
        self.ranks = ranks
        self.clear()

    def clear(self) -> None:
        self.hashes = np.empty(0, np.uint64)
        self.start = self.length = np.empty(0, np.int64)
        self.ids = np.empty(0, np.uint32)

    def encode(self, data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all words in turn, and the number of each word's ids."""
        hashes = hash_spans(data, bounds[:-1], bounds[1:])
        distinct, first, inverse = np.unique(hashes, return_index=True, return_inverse=True)
        if len(self.hashes) > MEMORY:
            self.clear()
        at = np.searchsorted(self.hashes, distinct)
        known = at < len(self.hashes)
        known[known] = self.hashes[at[known]] == distinct[known]
        new = first[~known]
        size = bounds[new + 1] - bounds[new]
        ids, ends = merge_words(gather(data, bounds[new], size), np.concatenate(([0], np.cumsum(size))), self.ranks)
        hashes = np.concatenate((self.hashes, distinct[~known]))
        order = np.argsort(hashes)
        self.start = np.concatenate((self.start, ends[:-1] + len(self.ids)))[order]
        self.length = np.concatenate((self.length, np.diff(ends)))[order]
        self.hashes, self.ids = hashes[order], np.concatenate((self.ids, ids))
        at = np.searchsorted(self.hashes, distinct)[inverse]
        return gather(self.ids, self.start[at], self.length[at]), self.length[at]


def encoded_rows(column: pa.Array, memory: Memory) -> Iterator[np.ndarray]:
    """The ids of each row of a column of word lists."""
    rows = column.offsets.to_numpy().astype(np.int64)
    words = column.values.slice(rows[0], rows[-1] - rows[0])
    rows = rows - rows[0]
    row, parts = 0, []
    for begin in range(0, max(len(words), 1), BLOCK):
        part = words.slice(begin, BLOCK)
        ids, length = memory.encode(*string_buffers(part))
        ends = np.concatenate(([0], np.cumsum(length)))
        while row < len(rows) - 1:
            low, high = max(rows[row] - begin, 0), min(rows[row + 1] - begin, len(part))
            parts.append(ids[ends[low] : ends[high]])
            if rows[row + 1] - begin > len(part):
                break
            yield np.concatenate(parts) if len(parts) > 1 else parts[0]
            row, parts = row + 1, []


def encode(docs: DataFrame, ranks_path: str | None = None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The ids of every text: ``doc_id``, ``ids`` (array of int), ``n_tokens``.

    Equals ordinary encoding by the tiktoken library with the same ranks: no
    special tokens.  Null and empty texts have no ids.  Every input row gives
    one row, whatever its id; other columns are not read.  ``ranks_path``
    defaults to the 50k vocabulary in the folder ``TOKENIZER_DIR``.
    """

    def run(memory: Memory, batch: pa.RecordBatch) -> pa.RecordBatch:
        ids = list(encoded_rows(batch.column("words"), memory))
        ends = np.concatenate(([0], np.cumsum([len(x) for x in ids])))
        lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate(ids).astype(np.int32)))
        return pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), lists, pa.array(np.diff(ends))], names=["doc_id", "ids", "n_tokens"]
        )

    return _over_words(docs, ranks_path, id_col, text_col, run, "ids array<int>, n_tokens long")


def decode(encoded: DataFrame, ranks_path: str | None = None) -> DataFrame:
    """The same rows with ``data``: the bytes that each row's ``ids`` stand for.
    Null ids give no bytes."""
    ranks = shared_ranks(encoded, ranks_path)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data = [
                decode_ids(np.array(x.as_py() or [], np.int64), ranks.value).tobytes() for x in batch.column("ids")
            ]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(data, pa.binary())], [*batch.schema.names, "data"])

    return encoded.mapInArrow(run, T.StructType([*encoded.schema.fields, T.StructField("data", T.BinaryType())]))


def decode_ids(ids: np.ndarray, ranks: Ranks) -> np.ndarray:
    return gather(ranks.bytes, ranks.bounds[ids], ranks.bounds[ids + 1] - ranks.bounds[ids])


def digests(docs: DataFrame, ranks_path: str | None = None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Encode and decode every text and return digests of both results:
    ``doc_id``, ``n_tokens``, ``ids_sha256`` over the ids as little-endian
    32-bit integers and ``decoded_sha256`` over the decoded bytes."""

    def run(memory: Memory, batch: pa.RecordBatch) -> pa.RecordBatch:
        counts, ids_digests, text_digests = [], [], []
        for ids in encoded_rows(batch.column("words"), memory):
            counts.append(len(ids))
            ids_digests.append(hashlib.sha256(np.ascontiguousarray(ids, "<u4")).hexdigest())
            text_digests.append(hashlib.sha256(decode_ids(ids.astype(np.int64), memory.ranks)).hexdigest())
        return pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(counts, pa.int64()), pa.array(ids_digests), pa.array(text_digests)],
            ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"],
        )

    return _over_words(
        docs, ranks_path, id_col, text_col, run, "n_tokens long, ids_sha256 string, decoded_sha256 string"
    )


def shared_ranks(df: DataFrame, path: str | None):
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    return df.sparkSession.sparkContext.broadcast(Ranks(read_ranks(path)))


def _over_words(docs: DataFrame, ranks_path, id_col, text_col, run, schema: str) -> DataFrame:
    ranks = shared_ranks(docs, ranks_path)

    def task(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        memory = Memory(ranks.value)
        for batch in batches:
            for row in range(0, batch.num_rows, 1024):
                yield run(memory, batch.slice(row, 1024))

    words = F.regexp_extract_all(F.coalesce(F.col(text_col), F.lit("")), F.lit(SPLIT_PATTERN), F.lit(0))
    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(F.col(id_col).alias("doc_id"), words.alias("words")).mapInArrow(task, f"doc_id {kind}, {schema}")
