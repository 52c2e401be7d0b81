"""Toxic text by logistic regression over hashed word n-grams and skip-grams.

Weights are learnt by the FTRL-proximal rule: every coordinate has a learning
rate of its own, and an L1 penalty keeps weights at zero until the evidence
outweighs it.  What remains is a short list that every task can hold.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidesync.llm.words import PUNCTUATION, SPACES, Words, mix, slices, split_words

#: Bytes between words: white space and punctuation other than apostrophe and hyphen.
BREAKS = SPACES + PUNCTUATION.replace(b"'", b"").replace(b"-", b"")
#: Features are hashed to this many bits; coordinate 0 is the bias.
BITS = 20


@dataclass
class Weights:
    """The coordinates whose weights are not zero."""

    index: np.ndarray
    weight: np.ndarray

    def table(self) -> np.ndarray:
        out = np.zeros(1 << BITS, np.float32)
        out[self.index] = self.weight
        return out


def features(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Hashed features of a slice and the row of each: words, pairs of
    neighbours, and pairs with one word between them."""
    row = np.repeat(np.arange(len(words.row) - 1), np.diff(words.row))
    found, rows = [words.hash], [row]
    for gap, salt in ((1, 0x2545F4914F6CDD1D), (2, 0x9E6C63D0876A9A47)):
        together = row[gap:] == row[:-gap]
        pair = mix(words.hash[:-gap] * np.uint64(salt) + words.hash[gap:])
        found.append(pair[together])
        rows.append(row[gap:][together])
    index = (np.concatenate(found) >> np.uint64(64 - BITS)).astype(np.int64)
    return np.maximum(index, 1), np.concatenate(rows)


def strength(count: np.ndarray) -> np.ndarray:
    """A feature's value in a text that holds it ``count`` times."""
    return 1.0 + np.log(count)


def learn(
    texts: Iterable[tuple[np.ndarray, np.ndarray]],
    labels: np.ndarray,
    passes: int = 5,
    rate: float = 4.0,
    beta: float = 1.0,
    l1: float = 7.0,
) -> Weights:
    """Follow the regularised leader over texts, each given as its distinct
    coordinates and their values."""
    z, n = np.zeros(1 << BITS), np.zeros(1 << BITS)

    def weights(z: np.ndarray, n: np.ndarray) -> np.ndarray:
        return np.where(np.abs(z) <= l1, 0.0, (np.sign(z) * l1 - z) * rate / (beta + np.sqrt(n)))

    for _ in range(passes):
        for (at, value), label in zip(texts, labels):
            z_at, n_at = z[at], n[at]
            w = weights(z_at, n_at)
            slope = (1.0 / (1.0 + np.exp(-np.clip(w @ value, -30, 30))) - label) * value
            grown = n_at + slope * slope
            z[at] = z_at + slope - (np.sqrt(grown) - np.sqrt(n_at)) / rate * w
            n[at] = grown
    w = weights(z, n)
    index = np.flatnonzero(w)
    return Weights(index.astype(np.int32), w[index].astype(np.float32))


class _Unpacked:
    """Packed texts, each unpacked only while the learner looks at it."""

    def __init__(self, packed: list[np.ndarray]):
        self.packed = packed

    def __iter__(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for x in self.packed:
            yield x & ((1 << BITS) - 1), (x >> BITS) / 64.0


def fit(
    docs: DataFrame,
    labels: DataFrame,
    label: str = "toxic",
    id_col: str = "doc_id",
    text_col: str = "text",
    most: int = 16384,
) -> Weights:
    """Learn from at most ``most`` labelled texts, those with the smallest
    hashes of their ids.

    Their features pass through one task, which returns only the weights.
    Rows without an id or a label are left out.  Without any labelled text
    there are no weights and every score is 0.5.
    """
    ids = F.col(id_col).alias("__id")
    chosen = (
        labels.where(F.col(label).isNotNull() & F.col(id_col).isNotNull())
        .groupBy(ids)
        .agg(F.max(label).cast("double").alias("__label"))
        .orderBy(F.xxhash64("__id"), "__id")
        .limit(most)
    )

    def extract(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "__text"):
            index, row = features(split_words(part.column("__text"), breaks=BREAKS))
            keys, counts = np.unique((row << BITS) | index, return_counts=True)
            bounds = np.searchsorted(keys, np.arange(part.num_rows + 1) << BITS)
            # One integer holds a coordinate and, above it, its value in 64ths.
            level = np.round(64 * strength(counts)).astype(np.int64)
            packed = ((level << BITS) | (keys & ((1 << BITS) - 1))).astype(np.int32)
            held = [packed[a:b].tobytes() for a, b in zip(bounds[:-1], bounds[1:])]
            yield pa.RecordBatch.from_arrays(
                [part.column("__id"), part.column("__label"), pa.array(held, pa.binary())], ["id", "label", "features"]
            )

    def train(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        texts, marks = [], []
        for batch in batches:
            for held, mark in zip(batch.column("features"), batch.column("label").to_pylist()):
                texts.append(np.append(np.frombuffer(held.as_buffer(), np.int32), 64 << BITS))
                marks.append(mark)
        if texts:
            found = learn(_Unpacked(texts), np.array(marks))
            yield pa.RecordBatch.from_arrays([pa.array(found.index), pa.array(found.weight)], ["index", "weight"])

    kind = docs.schema[id_col].dataType.simpleString()
    # ``chosen`` has at most ``most`` rows of two numbers, so it is broadcast.
    found = (
        docs.select(ids, F.col(text_col).alias("__text"))
        .join(F.broadcast(chosen), "__id")
        .mapInArrow(extract, f"id {kind}, label double, features binary")
        .repartition(1)
        .sortWithinPartitions(F.xxhash64("id"), "features")
        .mapInArrow(train, "index int, weight float")
        .toPandas()
    )
    return Weights(found["index"].to_numpy(np.int32), found["weight"].to_numpy(np.float32))


def score(docs: DataFrame, weights: Weights, text_col: str = "text", score_col: str = "toxic_score") -> DataFrame:
    """Every row of ``docs`` with the probability that its text is toxic.

    Whole texts are scored.
    Null and empty texts have the bias only.  All columns stay; one that is
    named ``score_col`` already is replaced.
    """
    docs = docs.drop(score_col)
    shared = docs.sparkSession.sparkContext.broadcast(weights)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = shared.value.table()
        known = table != 0
        for part in slices(batches, text_col):
            index, row = features(split_words(part.column(text_col), breaks=BREAKS))
            hit = known[index]
            keys, counts = np.unique((row[hit] << BITS) | index[hit], return_counts=True)
            weight = table[keys & ((1 << BITS) - 1)] * strength(counts)
            total = np.bincount(keys >> BITS, weight, minlength=part.num_rows) + table[0]
            found = 1.0 / (1.0 + np.exp(-np.clip(total, -30, 30)))
            yield pa.RecordBatch.from_arrays([*part.columns, pa.array(found)], [*part.schema.names, score_col])

    return docs.mapInArrow(run, T.StructType([*docs.schema.fields, T.StructField(score_col, T.DoubleType())]))
