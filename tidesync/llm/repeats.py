"""Long word runs that earlier documents hold already, by recompression.

Every document is rewritten in rounds: first runs of one word become one
symbol, then pairs of neighbouring symbols do.  Names are hashes of what they
stand for and the choice of pairs depends on the names alone, so all tasks
name equal text alike without exchanging a dictionary, and equal passages get
the same symbols inside, whatever surrounds them.

A window of words is looked up by the highest symbol that its own words fix.
Only windows whose symbol occurs in several documents are compared in full.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidesync.llm.sieve import sift
from tidesync.llm.words import Words, mix, slices, split_words, string_buffers
from tidesync.session import new_run_dir

#: Rounds of pairing; a symbol then stands for about ten words.
ROUNDS = 8
#: Words that a symbol should stand for, at least; the next number holds where
#: a window has no such symbol.
LEAST = (8, 4, 1)
#: A key with more than one in so many rows is common; there are fewer common
#: keys than this, whatever the size of the table.
COMMON = 1000
_BASES = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F)


def _levels(words: Words) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Symbols of each round: names, the bounds of the words that fix them, and
    how many words they stand for.

    A symbol that the edge of its text had a part in is fixed by no words;
    its bounds reach over the edge.
    """
    name, row = words.hash, np.repeat(np.arange(len(words.row) - 1), np.diff(words.row))
    low, high = np.arange(len(name)), np.arange(1, len(name) + 1)
    size = np.ones(len(name), np.int64)
    yield name, low, high, size
    for level in range(ROUNDS + 1):
        if not len(name):
            return
        joined = row[1:] == row[:-1]
        # Bounds of the neighbours, or one word over the edge.
        before = np.where(np.append(False, joined), np.append(0, low[:-1]), words.row[row] - 1)
        after = np.where(np.append(joined, False), np.append(high[1:], 0), words.row[row + 1] + 1)
        if level == 0:
            first = np.append(True, ~joined | (name[1:] != name[:-1]))
            at = np.flatnonzero(first)
            last = np.append(at[1:], len(name)) - 1
            length = last - at + 1
            name = np.where(length > 1, mix(name[at] + length.astype(np.uint64) * np.uint64(_BASES[1])), name[at])
            row, low, high, size = row[at], before[at], after[last], length
        else:
            left = (mix(name + np.uint64(level)) & np.uint64(1)).astype(bool)
            pair = np.append(left[:-1] & ~left[1:] & joined, False)
            at = np.flatnonzero(~np.append(False, pair[:-1]))
            paired, is_left = pair[at], left[at]
            follower = np.minimum(at + 1, len(name) - 1)
            # An unpaired left symbol is so because of its follower, a right one because of what precedes it.
            low_at = np.where(paired | is_left, low[at], before[at])
            high_at = np.where(paired | is_left, after[at], high[at])
            name = np.where(paired, mix(mix(name[at]) + name[follower] + np.uint64(level)), name[at])
            size = size[at] + np.where(paired, size[follower], 0)
            row, low, high = row[at], low_at, high_at
        yield name, low, high, size


def anchors(words: Words, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and row of every window of the texts, and the name of the highest
    symbol that the window's own words fix; windows of equal words get equal
    names."""
    row = np.repeat(np.arange(len(words.row) - 1), np.diff(words.row))
    start = np.flatnonzero(np.arange(len(row)) + window <= words.row[row + 1])
    name = np.zeros(len(start), np.uint64)
    waiting = np.arange(len(start))
    levels = list(enumerate(_levels(words)))
    # Symbols for several words come first: one for a common word is everywhere.
    for least in LEAST:
        for level, (names, low, high, size) in reversed(levels):
            long = size >= least
            names, low, high = names[long], low[long], high[long]
            if not len(waiting) or not len(names):
                continue
            at = np.searchsorted(low, start[waiting])
            found = at < len(low)
            at = np.minimum(at, len(low) - 1)
            found &= high[at] <= start[waiting] + window
            name[waiting[found]] = mix(names[at[found]] + np.uint64(level))
            waiting = waiting[~found]
    return start, row[start], name


def _windows(words: Words, start: np.ndarray, window: int) -> list[np.ndarray]:
    """Two hashes of every window."""
    out = []
    for base in _BASES:
        powers = np.full(len(words.hash) + 1, base, np.uint64)
        powers[0] = 1
        back = np.full(len(words.hash) + 1, pow(base, -1, 1 << 64), np.uint64)
        back[0] = 1
        sums = np.append(np.uint64(0), np.cumsum(words.hash * np.cumprod(powers)[:-1]))
        out.append(mix((sums[start + window] - sums[start]) * np.cumprod(back)[start]).view(np.int64))
    return out


def _copies(words: Words) -> np.ndarray:
    """A number for the text of each row, to tell rows with one id apart."""
    place = np.arange(len(words.hash), dtype=np.uint64)
    row = np.repeat(np.arange(len(words.row) - 1), np.diff(words.row))
    mixed = mix(words.hash + (place - words.row[row].astype(np.uint64)) * np.uint64(_BASES[0]))
    sums = np.append(np.uint64(0), np.cumsum(mixed))
    return (sums[words.row[1:]] - sums[words.row[:-1]]).view(np.int64)


def _stored(rows: DataFrame, name: str) -> DataFrame:
    """The rows written and read again, so that Spark knows their size when it
    picks a join."""
    path = f"{new_run_dir(rows.sparkSession, name)}/rows"
    rows.write.parquet(path)
    return rows.sparkSession.read.parquet(path)


def join_repeated(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Rows whose key two ids share, each with the key's least id as ``low``.

    The few common keys go to all tasks and their rows stay where they are, so
    that no task gets all rows of one key; the others are joined by key.
    """
    found = rows.groupBy(*keys).agg(F.min("id").alias("low"), F.max("id").alias("high"), F.count("*").alias("often"))
    repeated = _stored(found.where("low < high").select(*keys, "low", "often"), "repeated-keys")
    is_common = F.col("often") * COMMON > rows.count()
    common = F.broadcast(repeated.where(is_common).drop("often"))
    others = rows.join(common, keys, "left_anti").join(repeated.where(~is_common).drop("often"), keys)
    return rows.join(common, keys).unionByName(others)


def _whole_copies(docs: DataFrame) -> DataFrame:
    """``id`` and ``digest`` of texts that a document with a smaller id has
    word for word.  They need no windows: all of theirs recur."""
    texts = docs.where("id is not null").select("id", "digest")
    later = join_repeated(texts, ["digest"]).where("id > low")
    return _stored(later.select("id", "digest").distinct(), "copies")


def repeated_windows(docs: DataFrame, window: int) -> DataFrame:
    """``id``, ``copy`` and ``starts``: for each text, the first words of its
    windows that also occur in a document with a smaller id."""
    spark, kind = docs.sparkSession, docs.schema["id"].dataType.simpleString()
    folder = new_run_dir(spark, "repeats")

    def name(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text"):
            _, row, names = anchors(split_words(part.column("text"), lower=False), window)
            new = np.append(True, (names[1:] != names[:-1]) | (row[1:] != row[:-1])) if len(row) else np.zeros(0, bool)
            ids = part.column("id").take(pa.array(row[new]))
            yield pa.RecordBatch.from_arrays([ids, pa.array(names[new].view(np.int64))], ["id", "name"])

    docs = docs.where("id is not null")
    named = docs.mapInArrow(name, f"id {kind}, name long")
    named.write.parquet(f"{folder}/named")
    named = spark.read.parquet(f"{folder}/named")
    wanted = _stored(join_repeated(named, ["name"]).groupBy("id").agg(F.collect_set("name").alias("names")), "wanted")

    def compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text", most=1 << 20):
            words = split_words(part.column("text"), lower=False)
            start, row, names = anchors(words, window)
            bounds = np.searchsorted(row, np.arange(part.num_rows + 1))
            keep = np.zeros(len(start), bool)
            for k, (a, b) in enumerate(zip(bounds[:-1], bounds[1:])):
                keep[a:b] = np.isin(names[a:b].view(np.int64), part.column("names")[k].values.to_numpy())
            start, row = start[keep], row[keep]
            one, other = _windows(words, start, window)
            columns = [pa.array(x) for x in (_copies(words)[row], start - words.row[row], one, other)]
            yield pa.RecordBatch.from_arrays(
                [part.column("id").take(pa.array(row)), *columns], ["id", "copy", "start", "one", "other"]
            )

    schema = f"id {kind}, copy long, start long, one long, other long"
    asked, _ = sift(docs, wanted.select("id"))
    found = asked.join(wanted, "id").select("id", "text", "names").mapInArrow(compare, schema)
    found.write.parquet(f"{folder}/windows")
    found = spark.read.parquet(f"{folder}/windows")
    later = join_repeated(found, ["one", "other"]).where("id > low")
    return _stored(later.groupBy("id", "copy").agg(F.collect_set("start").alias("starts")), "later")


def remove_repeats(docs: DataFrame, window: int = 50, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Each document without the words that an earlier document holds.

    A word goes if it lies in a run of ``window`` words that also occurs in a
    document with a smaller id; runs are judged on the texts as they came.
    Words are separated by white space and compared unchanged.  Returns
    ``doc_id``, ``n_words``, ``n_removed`` and ``kept``, the other words
    joined by single spaces.  Null texts have no words.  Rows without an id
    are kept whole; rows with one id do not remove each other's words.
    """
    docs = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    kind = docs.schema["id"].dataType.simpleString()
    docs = docs.withColumn("digest", F.md5("text"))
    copies = _whole_copies(docs)
    # Few texts meet the tables of copies and repeats; the others are not shuffled.
    sifted, others = sift(docs, copies)
    copied = sifted.join(copies, copies.columns, "left_semi").drop("digest").withColumn("copied", F.lit(True))
    docs = others.unionByName(sifted.join(copies, copies.columns, "left_anti"))
    docs = docs.drop("digest").withColumn("copied", F.lit(False))
    starts = repeated_windows(docs.select("id", "text"), window)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text"):
            words = split_words(part.column("text"), lower=False)
            data, _ = string_buffers(part.column("text"))
            copies, counts = _copies(words), np.diff(words.row)
            gone = np.zeros(len(words.hash) + 1, np.int64)
            for row, lists in enumerate(part.column("found").to_pylist()):
                for own in lists or []:
                    if own["copy"] == copies[row]:
                        at = np.array(own["starts"]) + words.row[row]
                        np.add.at(gone, at, 1)
                        np.add.at(gone, at + window, -1)
            left = np.cumsum(gone)[:-1] == 0
            emptied = np.array(part.column("copied").to_pylist()) & (counts >= window)
            left &= ~np.repeat(emptied, counts)
            kept = []
            for a, b in zip(words.row[:-1], words.row[1:]):
                own = np.flatnonzero(left[a:b]) + a
                kept.append(b" ".join([data[s:e].tobytes() for s, e in zip(words.start[own], words.end[own])]).decode())
            removed = counts - np.add.reduceat(np.append(left, False), words.row[:-1]) * (counts > 0)
            yield pa.RecordBatch.from_arrays(
                [part.column("id"), pa.array(counts), pa.array(removed), pa.array(kept, pa.string())],
                ["doc_id", "n_words", "n_removed", "kept"],
            )

    by_id = starts.groupBy("id").agg(F.collect_list(F.struct("copy", "starts")).alias("found"))
    touched, whole = sift(docs, starts.select("id"))
    touched = touched.join(by_id, "id", "left")
    whole = whole.unionByName(copied)
    whole = whole.withColumn("found", F.lit(None).cast(touched.schema["found"].dataType))
    return touched.unionByName(whole).mapInArrow(run, f"doc_id {kind}, n_words long, n_removed long, kept string")
