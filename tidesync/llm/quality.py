"""Text quality by votes of labelled neighbours in a latent-semantic space.

A text's terms are triples of neighbouring character kinds (small letter,
capital, digit, bar, ...) and repetitions of words: what tells prose from
tables, shouting, symbol noise and loops in any language.  A truncated
singular value decomposition of labelled texts turns term counts into short
vectors.  Every text is compared with all labelled vectors, block by block,
and the nearest ones vote with weights that grow with their similarity.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidesync.llm.words import slices, split_words, string_buffers

#: Characters of one kind; small letters are kind 0, all other bytes the last kind.
KINDS = ["ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789", " \t", "\r\n", ".,;:?", "!", "|", "'\"()-", "#$%&*+=@^_~<>[]{}/\\"]
_N = len(KINDS) + 2
#: How far back a repeated word is looked for.
ECHOES = 4
TERMS = _N**3 + ECHOES

_KIND = np.full(256, _N - 1, np.int32)
_KIND[97:123] = 0
for _k, _characters in enumerate(KINDS, 1):
    _KIND[np.frombuffer(_characters.encode(), np.uint8)] = _k


@dataclass
class Voters:
    """A latent space and the labelled texts in it."""

    weight: np.ndarray
    basis: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray

    @property
    def prior(self) -> float:
        return float(self.labels.mean()) if len(self.labels) else 0.5

    def place(self, counts: np.ndarray) -> np.ndarray:
        """Unit vectors of texts in the latent space; zero for texts without terms."""
        counts = np.sqrt(counts) * self.weight
        found = counts @ self.basis
        return found / np.maximum(np.linalg.norm(found, axis=1, keepdims=True), 1e-9)

    def vote(self, counts: np.ndarray, neighbours: int, sharpness: float) -> np.ndarray:
        """The weighted share of label 1 among the nearest labelled texts."""
        if not len(self.labels):
            return np.full(len(counts), self.prior)
        near = self.place(counts) @ self.vectors.T
        n = min(neighbours, len(self.labels))
        best = np.argpartition(-near, n - 1, axis=1)[:, :n]
        weight = np.clip(np.take_along_axis(near, best, axis=1), 0, 1) ** sharpness
        total = weight.sum(axis=1)
        score = (weight * self.labels[best]).sum(axis=1) / np.maximum(total, 1e-12)
        return np.clip(np.where(total > 1e-12, score, self.prior), 0.0, 1.0)


def term_counts(texts: pa.Array) -> np.ndarray:
    """Counts of all terms in each text, over the whole text."""
    data, bounds = string_buffers(texts)
    kind = _KIND[data]
    triples = (kind[:-2] * _N + kind[1:-1]) * _N + kind[2:]
    counts = np.zeros((len(texts), TERMS), np.float32)
    for row, (start, end) in enumerate(zip(bounds[:-1], bounds[1:])):
        if end - start > 2:
            counts[row, : _N**3] = np.bincount(triples[start : end - 2], minlength=_N**3)
    words = split_words(texts)
    row = np.repeat(np.arange(len(texts)), np.diff(words.row))
    for back in range(1, ECHOES + 1):
        same = (words.hash[back:] == words.hash[:-back]) & (row[back:] == row[:-back])
        # A word has about six characters, so an echo counts as six triples.
        counts[:, _N**3 + back - 1] = 6 * np.bincount(row[back:][same], minlength=len(texts))
    return counts


def fit(
    docs: DataFrame,
    labels: DataFrame,
    label: str = "quality",
    id_col: str = "doc_id",
    text_col: str = "text",
    most: int = 4096,
    dimensions: int = 48,
) -> Voters:
    """Place at most ``most`` labelled texts in a latent space of their own.

    The labelled rows are those with the smallest hashes of their ids, so the
    choice neither depends on the tables' layout nor favours any source.  Rows
    without an id or a label are left out, and labels without a document have
    no effect.  Without any labelled text every score is 0.5.
    """
    ids = F.col(id_col).alias("__id")
    chosen = (
        labels.where(F.col(label).isNotNull() & F.col(id_col).isNotNull())
        .groupBy(ids)
        .agg(F.max(label).cast("double").alias("__label"))
        .orderBy(F.xxhash64("__id"), "__id")
        .limit(most)
    )
    texts = docs.select(ids, F.col(text_col).alias("__text"))

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "__text"):
            counts = [x.tobytes() for x in term_counts(part.column("__text"))]
            yield pa.RecordBatch.from_arrays([part.column("__label"), pa.array(counts, pa.binary())], ["label", "terms"])

    # ``chosen`` has at most ``most`` rows of two numbers, so it is broadcast.
    rows = (
        texts.join(F.broadcast(chosen), "__id")
        .select("__label", "__text")
        .mapInArrow(count, "label double, terms binary")
        .limit(most)
        .collect()
    )
    counts = np.stack([np.frombuffer(r.terms, np.float32) for r in rows]) if rows else np.zeros((0, TERMS), np.float32)
    labels_ = np.array([r.label for r in rows], np.float32)
    weight = np.log((2.0 + len(rows)) / (1.0 + (counts > 0).sum(axis=0))).astype(np.float32)
    scaled = np.sqrt(counts) * weight
    _, vectors = np.linalg.eigh((scaled.T @ scaled).astype(np.float64))
    voters = Voters(weight, vectors[:, ::-1][:, :dimensions].astype(np.float32), np.empty(0), labels_)
    voters.vectors = voters.place(counts)
    return voters


def score(
    docs: DataFrame,
    voters: Voters,
    text_col: str = "text",
    score_col: str = "quality_score",
    neighbours: int = 25,
    sharpness: float = 8.0,
) -> DataFrame:
    """Every row of ``docs`` with a score from 0 to 1 (higher: better text).

    Whole texts are scored.  Null and empty texts have no terms and get the
    share of good texts among the labelled ones.  All columns stay; one that
    is named ``score_col`` already is replaced.
    """
    docs = docs.drop(score_col)
    shared = docs.sparkSession.sparkContext.broadcast(voters)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, text_col, most=1 << 20):
            found = shared.value.vote(term_counts(part.column(text_col)), neighbours, sharpness)
            yield pa.RecordBatch.from_arrays(
                [*part.columns, pa.array(found, pa.float64())], [*part.schema.names, score_col]
            )

    return docs.mapInArrow(run, T.StructType([*docs.schema.fields, T.StructField(score_col, T.DoubleType())]))
