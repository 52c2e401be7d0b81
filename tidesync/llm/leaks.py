"""Test items inside training documents, by BM25 search with block-max WAND.

The test items form a small inverted index.  Every passage of every document
is a query against it.  All items above the threshold are retrieved, and a
match counts once the item's question and its answer both recur in the
document word for word.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidesync.llm.words import PUNCTUATION, SPACES, Words, mix, slices, split_words

#: Bytes between words: white space and ASCII punctuation.
BREAKS = SPACES + PUNCTUATION
#: A document's passages have this many words and start this far apart, so a
#: segment of an item always lies whole in one of them.
PASSAGE, STEP = 128, 64
#: Share of its highest possible score at which a segment is retrieved.
THRESHOLD = 0.6
#: Words of a shingle, and the share of shingles that must recur.
SHINGLE, OVERLAP = 5, 0.8
#: Last part of an item that is taken as its answer.
ANSWER = 0.25
#: Postings of a block, which share an upper bound.
BLOCK = 32
#: Items in one index; further items make further indexes.
ITEMS = 20_000
K1, B = 1.2, 0.75
_END = np.iinfo(np.int64).max


def rolled(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hashes of all runs of ``size`` words."""
    n = max(0, len(hashes) - size + 1)
    out = np.zeros(n, np.uint64)
    for k in range(size):
        out = mix(out + hashes[k : k + n])
    return out


class Index:
    """Impacts of terms on segments of items, as blocks of postings.

    An impact is the term's BM25 weight in the segment over the segment's
    highest possible score, so a verbatim copy scores 1.
    """

    def __init__(self, items: list[np.ndarray]):
        self.items = items
        cut = [(i, words[a : a + STEP]) for i, words in enumerate(items) for a in range(0, max(len(words), 1), STEP)]
        cut = [(i, w) for i, w in cut if len(w)]
        self.item = np.array([i for i, _ in cut], np.int64)
        mean = max(1.0, np.mean([len(w) for _, w in cut])) if cut else 1.0
        parts = [np.unique(w, return_counts=True) for _, w in cut]
        term = np.concatenate([t for t, _ in parts]) if parts else np.empty(0, np.uint64)
        tf = np.concatenate([c for _, c in parts]) if parts else np.empty(0)
        segment = np.repeat(np.arange(len(cut)), [len(t) for t, _ in parts])
        length = np.array([len(w) for _, w in cut], float)[segment] if cut else tf
        self.terms, at, df = np.unique(term, return_inverse=True, return_counts=True)
        idf = np.log1p((len(cut) - df + 0.5) / (df + 0.5))
        impact = idf[at] * tf * (K1 + 1) / (tf + K1 * (1 - B + B * length / mean))
        impact = impact / np.bincount(segment, impact, minlength=len(cut))[segment]
        order = np.lexsort((segment, at))
        self.segment, self.impact = segment[order], impact[order]
        self.bounds = np.searchsorted(at[order], np.arange(len(self.terms) + 1))
        # A segment's lightest terms, up to half the threshold, cannot lift it
        # to the threshold: the others must bring at least the other half.
        light = np.lexsort((impact, segment))
        first = np.searchsorted(segment[light], np.arange(len(cut)))
        total = np.cumsum(impact[light])
        before = np.concatenate(([0.0], total))[first] if cut else total
        heavy = np.ones(len(impact), bool)
        heavy[light] = total - before[segment[light]] > THRESHOLD / 2
        heavy = heavy[order]
        self.heavy_segment, self.heavy_impact = self.segment[heavy], self.impact[heavy]
        self.heavy_bounds = np.concatenate(([0], np.cumsum(heavy)))[self.bounds]
        self.lists = [
            _Postings(self.segment[a:b], self.impact[a:b]) for a, b in zip(self.bounds[:-1], self.bounds[1:])
        ]
        self.parts = [_question_and_answer(words) for words in items]

    def term_of(self, hashes: np.ndarray) -> np.ndarray:
        """The number of each word's term, or -1."""
        at = np.minimum(np.searchsorted(self.terms, hashes), len(self.terms) - 1)
        return np.where(self.terms[at] == hashes, at, -1)

    def search(self, terms: np.ndarray, threshold: float) -> list[tuple[int, float]]:
        """Segments that score at least ``threshold`` for a set of terms.

        Lists stay sorted by their next segment.  The pivot is the first
        segment that all lists up to it could lift to the threshold; if the
        bounds of their current blocks cannot, whole blocks are passed over.
        """
        lists = [self.lists[t].start() for t in terms]
        found = []
        while True:
            lists.sort(key=lambda x: x.at)
            bound, pivot = 0.0, -1
            for k, x in enumerate(lists):
                if x.at == _END:
                    break
                bound += x.most
                if bound >= threshold:
                    pivot = k
                    break
            if pivot < 0:
                return found
            target = lists[pivot].at
            while pivot + 1 < len(lists) and lists[pivot + 1].at == target:
                pivot += 1
            moving = lists[: pivot + 1]
            if sum(x.block_most(target) for x in moving) < threshold:
                after = min(x.block_end(target) for x in moving) + 1
                if pivot + 1 < len(lists):
                    after = min(after, lists[pivot + 1].at)
                target = max(after, target + 1)
            elif moving[0].at == target:
                score = sum(x.impact for x in moving)
                if score >= threshold:
                    found.append((target, score))
                target += 1
            for x in moving:
                x.skip_to(target)


class _Postings:
    """A term's segments in order, with the highest impact of each block."""

    def __init__(self, segment: np.ndarray, impact: np.ndarray):
        self.segments, self.impacts = segment.tolist(), impact.tolist()
        self.ends = segment[np.minimum(np.arange(BLOCK - 1, len(segment) + BLOCK - 1, BLOCK), len(segment) - 1)].tolist()
        self.block_mosts = np.maximum.reduceat(impact, np.arange(0, len(impact), BLOCK)).tolist()
        self.most = max(self.impacts) + 1e-12

    def start(self) -> _Postings:
        self.place = self.block = 0
        self.at, self.impact = self.segments[0], self.impacts[0]
        return self

    def _to_block(self, segment: int) -> bool:
        while self.block < len(self.ends) and self.ends[self.block] < segment:
            self.block += 1
        return self.block < len(self.ends)

    def block_most(self, segment: int) -> float:
        return self.block_mosts[self.block] + 1e-12 if self._to_block(segment) else 0.0

    def block_end(self, segment: int) -> int:
        return self.ends[self.block] if self._to_block(segment) else _END - 1

    def skip_to(self, segment: int) -> None:
        if self.at >= segment:
            return
        if not self._to_block(segment):
            self.at = _END
            return
        self.place = max(self.place, self.block * BLOCK)
        while self.segments[self.place] < segment:
            self.place += 1
        self.at, self.impact = self.segments[self.place], self.impacts[self.place]


def _question_and_answer(words: np.ndarray) -> tuple[int, np.ndarray, np.ndarray]:
    """Length and hashes of an item's shingles: those before its answer, and
    those that reach into it."""
    size = max(1, min(SHINGLE, len(words)))
    found = rolled(words, size)
    cut = len(found) - max(1, int(ANSWER * len(words)))
    return size, found[: max(cut, 0)], found[max(cut, 0) :]


def _passages(index: Index, words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Rows and starts of the passages in which some segment may reach the
    threshold, and the term of every word."""
    term = index.term_of(words.hash)
    row = np.repeat(np.arange(len(words.row) - 1), np.diff(words.row))
    steps = np.concatenate(([0], np.cumsum(-(-np.diff(words.row) // STEP))))
    step = steps[row] + (np.arange(len(term)) - words.row[row]) // STEP
    at = np.flatnonzero(term >= 0)
    count = index.heavy_bounds[term[at] + 1] - index.heavy_bounds[term[at]]
    at, count = at[count > 0], count[count > 0]
    ends = np.cumsum(count)
    posting = np.arange(ends[-1] if len(ends) else 0) + np.repeat(index.heavy_bounds[term[at]] - (ends - count), count)
    segments = max(1, len(index.item))
    key = np.repeat(step[at], count) * segments + index.heavy_segment[posting]
    # A passage is two neighbouring steps, so a step counts for two passages.
    key = np.concatenate((key, key - segments))
    weight = np.tile(index.heavy_impact[posting], 2)
    order = np.argsort(key, kind="stable")
    key, weight = key[order], weight[order]
    first = np.flatnonzero(np.concatenate(([True], key[1:] != key[:-1]))) if len(key) else np.empty(0, np.int64)
    bound = np.add.reduceat(weight, first) if len(first) else np.empty(0)
    passage = np.unique(key[first[bound >= THRESHOLD / 2 - 1e-9]] // segments)
    passage = passage[passage >= 0]
    rows = np.searchsorted(steps, passage, "right") - 1
    return rows, words.row[rows] + (passage - steps[rows]) * STEP, term


def leaks_in(index: Index, words: Words) -> Iterator[tuple[int, int, float, float, float]]:
    """Row, item, score, and shares of question and answer found, for every
    item that a row's document holds."""
    if not len(index.terms) or not len(words.hash):
        return
    best: dict[tuple[int, int], float] = {}
    rows, starts, term = _passages(index, words)
    for row, start in zip(rows.tolist(), starts.tolist()):
        terms = np.unique(term[start : min(start + PASSAGE, words.row[row + 1])])
        for segment, score in index.search(terms[terms >= 0], THRESHOLD):
            pair = row, int(index.item[segment])
            best[pair] = max(best.get(pair, 0.0), score)
    there: dict[tuple[int, int], np.ndarray] = {}
    for (row, item), score in sorted(best.items()):
        size, question, answer = index.parts[item]
        if (row, size) not in there:
            there = {(row, size): rolled(words.hash[words.row[row] : words.row[row + 1]], size)}
        if not len(question) and len(there[row, size]) > 1:
            # An item of one shingle has no question apart; it leaks only where it is the whole text.
            continue
        asked, answered = (
            float(np.isin(x, there[row, size]).mean()) if len(x) else 1.0 for x in (question, answer)
        )
        if asked >= OVERLAP and answered >= OVERLAP:
            yield row, item, score, asked, answered


def mark(
    docs: DataFrame,
    items: DataFrame,
    text_col: str = "text",
    item_id: str = "item_id",
    item_text: str = "text",
    leaks_col: str = "leaks",
) -> DataFrame:
    """Every row of ``docs`` with a list of the test items that it holds.

    The list has the item, its score, and the shares of the question's and the
    answer's shingles that recur; it is empty for clean, empty and null texts.
    Items without an id or without words match nothing.  All columns stay; one
    that is named ``leaks_col`` already is replaced.  An index holds at most
    ``ITEMS`` items, and the documents pass through one index after another.
    """
    docs = docs.drop(leaks_col)
    kind = items.schema[item_id].dataType
    entry = T.StructType(
        [T.StructField("item_id", kind)] + [T.StructField(n, T.DoubleType()) for n in ("score", "question", "answer")]
    )
    schema = T.StructType([*docs.schema.fields, T.StructField(leaks_col, T.ArrayType(entry))])
    out = docs.withColumn(leaks_col, F.array().cast(schema[leaks_col].dataType))
    for names, words in _item_blocks(items, item_id, item_text):
        shared = docs.sparkSession.sparkContext.broadcast((names, words))

        def run(batches: Iterable[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            names, index = shared.value[0], Index(shared.value[1])
            for part in slices(batches, text_col):
                found = part.column(leaks_col).to_pylist()
                for row, item, *shares in leaks_in(index, split_words(part.column(text_col), breaks=BREAKS)):
                    found[row].append(dict(zip(("item_id", "score", "question", "answer"), (names[item], *shares))))
                columns = dict(zip(part.schema.names, part.columns))
                columns[leaks_col] = pa.array(found, part.schema.field(leaks_col).type)
                yield pa.RecordBatch.from_arrays(list(columns.values()), list(columns))

        out = out.mapInArrow(run, schema)
    return out


def _item_blocks(items: DataFrame, item_id: str, item_text: str) -> Iterator[tuple[list, list[np.ndarray]]]:
    """Ids and word hashes of the items, ``ITEMS`` at a time."""
    names, words = [], []
    kept = items.where(F.col(item_id).isNotNull() & F.col(item_text).isNotNull()).select(item_id, item_text).distinct()
    for name, text in kept.toLocalIterator():
        hashes = split_words(pa.array([text]), breaks=BREAKS).hash
        if len(hashes):
            names.append(name)
            words.append(hashes)
        if len(names) == ITEMS:
            yield names, words
            names, words = [], []
    if names:
        yield names, words


def pairs(docs: DataFrame, items: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """One row for each document and test item that it holds."""
    marked = mark(docs.select(F.col(id_col).alias("doc_id"), "text"), items)
    return marked.select("doc_id", F.inline("leaks"))
