"""Groups of near-equal documents by circulant MinHash.

Two permutations make every coordinate of a signature: the first scatters a
document's shingles over a ring, the second gives each place of the ring a
value, and turning it by one place gives the next coordinate.  Documents that
agree on a band of coordinates share a bucket; pairs from a bucket count as
linked only after their whole shingle sets are compared.

A bucket never yields all its pairs.  A few of its documents are compared with
the others, links join documents into groups, and only documents that are
still in different groups are compared further, until none are left.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidesync.llm.words import mix, shingles, slices, split_words
from tidesync.session import new_run_dir

#: Bands and the coordinates of each.  A pair of similarity 0.8 misses all
#: bands once in ten million times.
BANDS, ROWS = 40, 5
COORDINATES = BANDS * ROWS
#: Places of the ring.
RING = 1 << 20
#: Coordinates in a document's sketch, which holds so many bits of each; the
#: first ``COORDINATES`` of them make the bands.
DRAWN, PLANES = 400, 2
#: 64-bit numbers that hold one bit of every coordinate drawn.
SKETCH = -(-DRAWN // 64)
#: Pairs of ids that are small enough to send to every task.
FEW = 500_000


class Circulant:
    """The two permutations of the ring."""

    def __init__(self) -> None:
        random = np.random.default_rng(11)
        self.scatter = random.permutation(RING)
        values = random.permutation(RING).astype(np.uint32)
        values = np.concatenate((values, values[:DRAWN]))
        self.turns = np.lib.stride_tricks.sliding_window_view(values, DRAWN)

    def signature(self, found: np.ndarray) -> np.ndarray:
        """The least value over a set of shingles, for every turn of the ring."""
        places = self.scatter[(found % np.uint64(RING)).astype(np.int64)]
        out = np.full(DRAWN, np.iinfo(np.uint32).max, np.uint32)
        for k in range(0, len(places), 8192):
            np.minimum(out, self.turns[places[k : k + 8192]].min(axis=0), out=out)
        return out


def _signed(docs: DataFrame, size: int) -> DataFrame:
    """Each document's set size, fingerprint, buckets and sketch."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ring = Circulant()
        band = np.arange(BANDS, dtype=np.uint64) + np.uint64(1)
        for part in slices(batches, "text"):
            found, bounds = shingles(split_words(part.column("text")), size)
            count = np.diff(bounds)
            signatures = np.stack([ring.signature(found[a:b]) for a, b in zip(bounds[:-1], bounds[1:])])
            buckets = np.tile(band, (len(count), 1))
            for k in range(ROWS):
                buckets = mix(buckets * np.uint64(0x9E3779B97F4A7C15) + signatures[:, k:COORDINATES:ROWS].astype(np.uint64))
            bits = np.zeros((len(count), PLANES, SKETCH * 64), np.uint8)
            # Each value is mixed first: the least of many values has few bits of its own.
            mixed = mix(signatures.astype(np.uint64))
            for plane in range(PLANES):
                bits[:, plane, :DRAWN] = mixed >> np.uint64(plane) & np.uint64(1)
            sketch = np.packbits(bits.reshape(len(count), -1), axis=1).view(np.int64)
            # Two sums over the set's mixed shingles tell sets apart.
            prints = [
                np.append(np.cumsum(mix(found ^ np.uint64(salt))), np.uint64(0)) for salt in (0x5851F42D4C957F2D, 0x14057B7EF767814F)
            ]
            prints = [p[bounds[1:] - 1] - np.where(bounds[:-1] > 0, p[bounds[:-1] - 1], np.uint64(0)) for p in prints]
            lists = [
                pa.FixedSizeListArray.from_arrays(pa.array(x.reshape(-1).view(np.int64)), x.shape[1]).cast(pa.list_(pa.int64()))
                for x in (np.column_stack(prints), buckets, sketch)
            ]
            yield pa.RecordBatch.from_arrays(
                [part.column("id"), pa.array(count), *lists], ["id", "n", "print", "buckets", "sketch"]
            )

    kind = docs.schema["id"].dataType.simpleString()
    return docs.mapInArrow(run, f"id {kind}, n long, print array<long>, buckets array<long>, sketch array<long>")


def _sets(docs: DataFrame, size: int) -> DataFrame:
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text"):
            found, bounds = shingles(split_words(part.column("text")), size)
            held = [found[a:b].tobytes() for a, b in zip(bounds[:-1], bounds[1:])]
            yield pa.RecordBatch.from_arrays([part.column("id"), pa.array(held, pa.binary())], ["id", "found"])

    return docs.mapInArrow(run, f"id {docs.schema['id'].dataType.simpleString()}, found binary")


def _own(sets: DataFrame) -> DataFrame:
    """How many shingles of a set no other set holds: ``id`` and ``own``, for
    sets that have any.  A batch's sets are added up before the shuffle."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [np.frombuffer(x.as_buffer(), np.uint64) for x in batch.column("found")]
            if found:
                row = np.repeat(np.arange(len(found)), [len(x) for x in found])
                shingle, at, often = np.unique(np.concatenate(found), return_index=True, return_counts=True)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(shingle.view(np.int64)), batch.column("id").take(pa.array(row[at])), pa.array(often)],
                    ["shingle", "id", "often"],
                )

    held = sets.mapInArrow(run, f"shingle long, id {sets.schema['id'].dataType.simpleString()}, often long")
    held = held.groupBy("shingle").agg(F.min("id").alias("id"), F.sum("often").alias("often"))
    return held.where("often = 1").groupBy("id").agg(F.count("*").alias("own"))


def _verified(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs whose sets have that similarity."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for a, b in zip(batch.column("found_a"), batch.column("found_b")):
                a, b = np.frombuffer(a.as_buffer(), np.uint64), np.frombuffer(b.as_buffer(), np.uint64)
                both = np.concatenate((a, b))
                both.sort()
                common = int((both[1:] == both[:-1]).sum())
                keep.append(100 * common >= percent * (len(a) + len(b) - common))
            kept = batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))
            yield kept

    one, other = (sets.select(F.col("id").alias(x), F.col("found").alias(f"found_{x}")) for x in "ab")
    kind = pairs.schema["a"].dataType.simpleString()
    return (
        pairs.join(one, "a").join(other, "b").select("a", "b", "found_a", "found_b").mapInArrow(run, f"a {kind}, b {kind}")
    )


def components(links: DataFrame, folder: str) -> DataFrame:
    """``id`` and ``component``, the least id that links lead to.

    ``links`` has pairs ``a``, ``b``.  In turns, every node's greater
    neighbours and then its smaller ones are tied to the least of them, which
    shortens all paths until each component is a star around its least node.
    """
    spark = links.sparkSession
    edges = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a != b").distinct()
    turn = 0
    while True:
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
        edges = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        least = edges.groupBy("a").agg(F.min("b").alias("least"))
        tied = edges.join(least, "a").where("b != least").select(F.col("b").alias("a"), F.col("least").alias("b"))
        least.withColumnRenamed("least", "b").union(tied).distinct().write.parquet(f"{folder}/edges-{turn}")
        edges = spark.read.parquet(f"{folder}/edges-{turn}")
        turn += 1
        ends = edges.select("b").distinct().withColumnRenamed("b", "a")
        many = edges.groupBy("a").count().where("count > 1").select("a")
        if edges.join(ends, "a", "left_semi").select("a").union(many).isEmpty():
            return edges.select(F.col("a").alias("id"), F.col("b").alias("component"))


def _few(df: DataFrame) -> DataFrame:
    """Mark a written table of ids for broadcasting if it is small."""
    return F.broadcast(df) if df.count() <= FEW else df


def _unlike(one: str, other: str) -> Column:
    """Coordinates in which two sketches differ."""

    def differing(word: int) -> Column:
        places = range(word, PLANES * SKETCH, SKETCH)
        planes = [F.col(f"{one}.sketch")[k].bitwiseXOR(F.col(f"{other}.sketch")[k]) for k in places]
        return F.bit_count(reduce(Column.bitwiseOR, planes))

    return reduce(Column.__add__, [differing(word) for word in range(SKETCH)])


def group(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", size: int = 5, percent: int = 80) -> DataFrame:
    """Each document's shingle count and the least id of its group.

    Documents are linked when their sets of ``size``-word shingles share
    ``percent`` of their union; A to Z count as a to z.  Returns ``doc_id``,
    ``n_shingles`` and ``component_id``.  Documents without words are linked
    with nothing, and neither are rows without an id.  Repeated rows each keep
    their own row; rows with one id belong to one group.
    """
    spark = docs.sparkSession
    folder = new_run_dir(spark, "near-duplicates")
    docs = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    _signed(docs, size).write.parquet(f"{folder}/signed")
    signed = spark.read.parquet(f"{folder}/signed")
    # Equal sets are one document from here on, however many copies there are.
    named = signed.where("id is not null and n > 0")
    firsts = named.groupBy("print", "n").agg(F.min("id").alias("first"))
    copies = named.select("id", "print", "n").join(firsts, ["print", "n"]).select("id", "first").distinct()
    copies.write.parquet(f"{folder}/copies")
    copies = spark.read.parquet(f"{folder}/copies")

    one_each = named.join(firsts.select("print", F.col("first").alias("id")), ["print", "id"], "left_semi")
    # Only ids go through the buckets; sketches follow for those that share one.
    places = one_each.select("id", F.explode("buckets").alias("bucket"))
    shared = places.groupBy("bucket").agg(F.min("id").alias("low"), F.max("id").alias("high")).where("low != high")
    places.join(shared.select("bucket"), "bucket").distinct().write.parquet(f"{folder}/places")
    places = spark.read.parquet(f"{folder}/places")
    _sets(docs.join(places.select("id").distinct(), "id", "left_semi"), size).write.parquet(f"{folder}/sets")
    sets = spark.read.parquet(f"{folder}/sets").dropDuplicates(["id"])
    # A document with too many shingles of its own has no link, whatever its buckets say.
    able = one_each.select("id", "n", "sketch").join(_own(sets), "id", "left").withColumn("own", F.coalesce("own", F.lit(0)))
    able = able.where(100 * (F.col("n") - F.col("own")) >= percent * F.col("n")).dropDuplicates(["id"])
    places.join(able, "id").withColumn("component", F.col("id")).write.parquet(f"{folder}/members-0")
    members = spark.read.parquet(f"{folder}/members-0")

    links = copies.where("id != first").select(F.col("id").alias("a"), F.col("first").alias("b"))
    # Two sets of the wished similarity differ in this share of their sketches;
    # a pair that differs by over six standard deviations more is none.
    share = (1 - percent / 100) * (1 - 0.5**PLANES)
    most = int(DRAWN * share + 6 * (DRAWN * share * (1 - share)) ** 0.5) + 1
    turn, pivots, groups = 0, 2, None
    while not members.isEmpty():
        order = Window.partitionBy("bucket").orderBy(F.xxhash64("id"), "id")
        chosen = members.withColumn("turn", F.row_number().over(order)).where(F.col("turn") <= pivots)
        # Two sets share no more than what either has in common with any other.
        common = F.least(F.col("m.n") - F.col("m.own"), F.col("p.n") - F.col("p.own"))
        near = (
            (F.col("m.component") != F.col("p.component"))
            & ((100 + percent) * common >= percent * (F.col("m.n") + F.col("p.n")))
            & (_unlike("m", "p") <= most)
        )
        pairs = members.alias("m").join(chosen.alias("p"), (F.col("m.bucket") == F.col("p.bucket")) & near)
        pairs = pairs.select(F.greatest("m.id", "p.id").alias("a"), F.least("m.id", "p.id").alias("b")).distinct()
        pairs.write.parquet(f"{folder}/pairs-{turn}")
        pairs = spark.read.parquet(f"{folder}/pairs-{turn}")
        if not pairs.isEmpty():
            ids = pairs.select(F.col("a").alias("id")).union(pairs.select("b")).distinct()
            wanted = sets.join(_few(ids), "id", "left_semi")
            _verified(_few(pairs), wanted, percent).write.parquet(f"{folder}/links-{turn}")
            found = spark.read.parquet(f"{folder}/links-{turn}")
            if not found.isEmpty():
                links = links.union(found)
                groups = components(links, f"{folder}/groups-{turn}")
        # The chosen have met all others of their bucket.  What is left matters
        # only where a bucket still holds several groups.
        left = members.join(chosen.select("bucket", "id"), ["bucket", "id"], "left_anti")
        if groups is not None:
            left = left.drop("component").join(groups, "id", "left")
            left = left.withColumn("component", F.coalesce("component", "id"))
        mixed = left.groupBy("bucket").agg(F.min("component").alias("low"), F.max("component").alias("high"))
        left = left.join(mixed.where("low != high").select("bucket"), "bucket", "left_semi")
        turn, pivots = turn + 1, pivots * 32
        left.select("bucket", "id", "n", "sketch", "component").write.parquet(f"{folder}/left-{turn}")
        left = spark.read.parquet(f"{folder}/left-{turn}")
        own = _own(sets.join(_few(left.select("id").distinct()), "id", "left_semi"))
        left = left.join(own, "id", "left").withColumn("own", F.coalesce("own", F.lit(0)))
        left.where(100 * (F.col("n") - F.col("own")) >= percent * F.col("n")).write.parquet(f"{folder}/members-{turn}")
        members = spark.read.parquet(f"{folder}/members-{turn}")
    if groups is None:
        groups = components(links, f"{folder}/groups")
    return (
        signed.select("id", "n")
        .join(groups, "id", "left")
        .select(
            F.col("id").alias("doc_id"),
            F.col("n").alias("n_shingles"),
            F.coalesce("component", "id").alias("component_id"),
        )
    )
