"""Groups of documents by exact similarity of their shingle sets.

The join asks, for every document, which others share enough of its shingles.
Most documents can be ruled out at once: a set's partner shares a known number
of its first shingles in hash order, so a document with too many there that
occur nowhere else has none.  The rest fall into clusters of documents with a
rare shingle in common, and each cluster is searched through inverted lists.

The search merges a document's short lists with a heap, jumps over documents
that too few lists can hold, and looks candidates up in the long lists by
bisection.  Documents found to be linked form cells, and a cell is searched
only until its first link, so a family of near copies costs one short search
for each member.
"""

from __future__ import annotations

from bisect import bisect_left
from collections import defaultdict
from collections.abc import Iterable, Iterator
from heapq import heapify, heappop, heappush
from math import log2

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidesync.llm.near_duplicates import components
from tidesync.llm.sieve import sift
from tidesync.llm.words import mix, shingles, slices, split_words
from tidesync.session import new_run_dir

#: Shingles in the documents that one task searches at a time, roughly.
BLOCK = 1 << 19
#: Weight of a list's length in the choice of long lists.
LENGTH_WEIGHT = 0.0085


class Lists:
    """Inverted lists over documents added one by one, none of which has
    fewer than ``smallest`` shingles."""

    def __init__(self, percent: int, smallest: int) -> None:
        self.percent, self.smallest = percent, smallest
        self.sizes: list[int] = []
        self.held: defaultdict[int, dict[int, list[int]]] = defaultdict(dict)
        self.joined: list[int] = []

    def _root(self, cell: int) -> int:
        while self.joined[cell] != cell:
            self.joined[cell] = cell = self.joined[self.joined[cell]]
        return cell

    def add(self, found: list[int], size: int) -> list[int]:
        """Add a set, of whose ``size`` shingles ``found`` can occur in others.
        Returns earlier documents linked to it, one for each group of them."""
        partner = max(self.smallest, -(-self.percent * size // 100))
        least = -(-self.percent * (size + partner) // (100 + self.percent))
        if len(found) < least:
            return []
        lists: defaultdict[int, list[list[int]]] = defaultdict(list)
        for shingle in found:
            for cell, ids in self.held[shingle].items():
                lists[cell].append(ids)
        links: dict[int, int] = {}
        home = None
        for cell, shared in lists.items():
            if len(shared) >= least and self._root(cell) not in links:
                link = self._first(shared, size, least)
                if link is not None:
                    links[self._root(cell)] = link
                    home = cell if home is None else home
        if home is None:
            home = len(self.joined)
            self.joined.append(home)
        for root in links:
            self.joined[root] = self._root(home)
        for shingle in found:
            self.held[shingle].setdefault(home, []).append(len(self.sizes))
        self.sizes.append(size)
        return list(links.values())

    def _first(self, lists: list[list[int]], size: int, least: int) -> int | None:
        """The first document that is similar enough, if any; at least
        ``least`` of the lists would have to hold it."""
        lists.sort(key=len)
        probed = min(least - 1, int(least / (LENGTH_WEIGHT * log2(len(lists[-1])) + 1)))
        merged, probed_lists = lists[: len(lists) - probed], lists[len(lists) - probed :]
        least -= probed
        at = [0] * len(merged)
        heap = [(ids[0], k) for k, ids in enumerate(merged)]
        heapify(heap)
        while len(heap) >= least:
            candidate = heap[0][0]
            passed = []
            while heap and heap[0][0] == candidate:
                passed.append(heappop(heap)[1])
            if len(passed) >= least:
                common = len(passed)
                for ids in probed_lists:
                    place = bisect_left(ids, candidate)
                    common += place < len(ids) and ids[place] == candidate
                if 100 * common >= self.percent * (size + self.sizes[candidate] - common):
                    return candidate
                goal = candidate + 1
            else:
                # A document before the next head would be in these lists alone, which are too few.
                while heap and len(passed) < least - 1:
                    passed.append(heappop(heap)[1])
                if not heap:
                    return None
                goal = heap[0][0]
            for k in passed:
                at[k] = bisect_left(merged[k], goal, at[k])
                if at[k] < len(merged[k]):
                    heappush(heap, (merged[k][at[k]], k))
        return None


def _prints(found: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """A 64-bit hash of each set; null for empty ones."""
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(mix(found ^ np.uint64(0x5851F42D4C957F2D)))))
    return pa.array(mix(sums[bounds[1:]] - sums[bounds[:-1]]).view(np.int64), mask=np.diff(bounds) == 0)


def _looked_at(n: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """How many of a set's first shingles are looked at, and how many of those
    a similar set shares at least, for sets of ``n`` shingles."""
    least = -(-percent * n // 100)
    # The more are looked at, the more a partner has to share; a partner may be smaller.
    more = (100 - percent) * np.stack((n, least)) // 100 + 1
    return n - least + more[0], more[1]


def _sized(docs: DataFrame, size: int, percent: int) -> DataFrame:
    """Each document's set: ``n`` shingles, its ``print``, and how many of its
    first shingles may be its own if it has a link (``spare``)."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text"):
            found, bounds = shingles(split_words(part["text"]), size)
            count = np.diff(bounds)
            first, shared = _looked_at(count, percent)
            yield pa.RecordBatch.from_arrays(
                [part["id"], pa.array(count), _prints(found, bounds), pa.array(first - shared)], ["id", "n", "print", "spare"]
            )

    return docs.mapInArrow(run, f"id {docs.schema['id'].dataType.simpleString()}, n long, print long, spare long")


def _unshared(docs: DataFrame, size: int, percent: int) -> DataFrame:
    """How many of a set's first shingles occur in no other: ``print``, ``own``."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text"):
            found, bounds = shingles(split_words(part["text"]), size)
            count = np.diff(bounds)
            first, _ = _looked_at(count, percent)
            row = np.repeat(np.arange(len(count)), count)
            looked = np.arange(len(found)) - bounds[:-1][row] < first[row]
            shingle, at, often = np.unique(found[looked], return_index=True, return_counts=True)
            prints = _prints(found, bounds).take(pa.array(row[looked][at]))
            yield pa.RecordBatch.from_arrays(
                [pa.array(shingle.view(np.int64)), prints, pa.array(often)], ["shingle", "print", "often"]
            )

    seen = docs.mapInArrow(run, "shingle long, print long, often long")
    seen = seen.groupBy("shingle").agg(F.min("print").alias("print"), F.sum("often").alias("often"))
    return seen.where("often = 1").groupBy("print").agg(F.count("*").alias("own"))


def _sets(docs: DataFrame, size: int) -> DataFrame:
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text"):
            found, bounds = shingles(split_words(part["text"]), size)
            held = [found[a:b].tobytes() for a, b in zip(bounds[:-1], bounds[1:])]
            yield pa.RecordBatch.from_arrays(
                [_prints(found, bounds), pa.array(np.diff(bounds)), pa.array(held, pa.binary())], ["print", "n", "found"]
            )

    return docs.mapInArrow(run, "print long, n long, found binary")


def _clusters(sets: DataFrame, percent: int, folder: str) -> DataFrame:
    """``set`` and ``cluster`` of sets that may have a link.

    In order of frequency, two similar sets have one of their first shingles in
    common; the rarest come first, so frequent passages join no clusters."""
    spark = sets.sparkSession

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for one, found in zip(batch["set"], batch["found"]):
                shingle = np.frombuffer(found.as_buffer(), np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(shingle), pa.repeat(one, len(shingle))], ["shingle", "set"])

    def each(some: DataFrame) -> DataFrame:
        return some.select("set", "found").mapInArrow(run, "shingle long, set long")

    # A shingle's head is one of the sets that hold it; all of them are tied to it.
    often = each(sets).groupBy("shingle").agg(F.count("*").alias("often"), F.min("set").alias("head"))
    often.write.parquet(f"{folder}/often")
    often = spark.read.parquet(f"{folder}/often")
    own = often.where("often = 1").groupBy(F.col("head").alias("set")).agg(F.count("*").alias("own"))
    # How many shared shingles come first, after those of the set's own.
    first = F.col("n") - F.ceil(F.col("n") * percent / 100) + 1 - F.coalesce("own", F.lit(0))
    able = sets.join(own, "set", "left").withColumn("first", first).where("first > 0")
    able.select("set", "first", "found").write.parquet(f"{folder}/able")
    able = spark.read.parquet(f"{folder}/able")
    # Shingles of equal frequency and head lead to the same cluster, so their order does not matter.
    order = Window.partitionBy("set").orderBy("often", "head")
    shared = each(able).join(often.where("often > 1"), "shingle").select("set", "often", "head")
    ranked = shared.withColumn("rank", F.row_number().over(order)).join(able.select("set", "first"), "set")
    joined = ranked.where("rank <= first").select(F.col("set").alias("a"), F.col("head").alias("b")).distinct()
    joined.write.parquet(f"{folder}/joined")
    found = components(spark.read.parquet(f"{folder}/joined"), f"{folder}/clusters")
    heads = found.select(F.col("component").alias("set"), F.col("component").alias("cluster")).distinct()
    return found.select(F.col("id").alias("set"), F.col("component").alias("cluster")).union(heads)


def _search(items: DataFrame, percent: int) -> DataFrame:
    """Links among the sets of each item, enough to join all that belong together."""

    def run(table: pa.Table) -> pa.Table:
        names, sizes, clusters = table["set"].to_numpy(), table["n"].to_pylist(), table["cluster"].to_pylist()
        found = [np.frombuffer(x.as_buffer(), np.int64) for x in table["found"]]
        shingle, at, often = np.unique(np.concatenate(found), return_inverse=True, return_counts=True)
        smallest: dict[int, int] = {}
        for cluster, size in zip(clusters, sizes):
            smallest[cluster] = min(size, smallest.get(cluster, size))
        searched = {cluster: Lists(percent, size) for cluster, size in smallest.items()}
        members: defaultdict[int, list[int]] = defaultdict(list)
        links, done = [], 0
        for k, (cluster, size) in enumerate(zip(clusters, sizes)):
            mine = at[done : done + size]
            done += size
            lists, members_here = searched[cluster], members[cluster]
            for other in lists.add(mine[often[mine] > 1].tolist(), size):
                links.append((names[k], names[members_here[other]]))
            if len(lists.sizes) > len(members_here):
                members_here.append(k)
        pairs = np.array(links, np.int64).reshape(-1, 2)
        return pa.table({"a": pairs[:, 0], "b": pairs[:, 1]})

    return items.groupBy("home", "part").applyInArrow(run, "a long, b long")


def group(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", size: int = 5, percent: int = 80, block: int = BLOCK
) -> DataFrame:
    """Each document's shingle count and the least id that links lead to.

    Two documents are linked when their sets of ``size``-word shingles share
    ``percent`` of their union; A to Z count as a to z.  A text of fewer words
    is one shingle.  Returns ``doc_id``, ``n_shingles`` and ``component_id``.

    Documents without words are linked with nothing.  Every row counts as a
    document of its own, so repeated rows are linked copies.  A row without an
    id is linked with nothing and its ``component_id`` is null.  Shingles and
    sets are compared by hashes of 53 and 64 bits.
    """
    spark = docs.sparkSession
    folder = new_run_dir(spark, "set-join")

    def written(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    docs = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    named = docs.where("id is not null")
    sized = written(_sized(docs, size, percent), "sized").withColumn("print", F.expr("if(id is null, null, print)"))
    # Copies share all shingles and are one set from here on.
    first = sized.where("print is not null").groupBy("print").agg(F.min("id").alias("id"), F.min("spare").alias("spare"))
    hopeful = first.join(_unshared(named, size, percent), "print", "left").where("coalesce(own, 0) <= spare")
    hopeful = written(hopeful.select("id", "print"), "hopeful")
    # Most texts have no hope of a link and are not shuffled.
    sifted, _ = sift(named, hopeful.select("id"))
    sets = _sets(sifted.join(hopeful.select("id").distinct(), "id", "left_semi"), size)
    sets = sets.where("n > 0").dropDuplicates(["print"])
    sets = written(sets.withColumn("set", F.monotonically_increasing_id()), "sets")

    clusters = written(_clusters(sets, percent, folder), "clustered")
    weights = sets.select("set", "n").join(clusters, "set").groupBy("cluster").agg(F.sum("n").alias("weight"))
    weights = written(weights.withColumn("blocks", F.ceil(F.col("weight") / block)), "weights")
    small = weights.where("blocks = 1").agg(F.coalesce(F.sum("weight"), F.lit(0))).first()[0]
    held = sets.join(clusters.join(weights, "cluster"), "set")
    held = held.withColumn("block", F.pmod(F.xxhash64("set"), "blocks"))
    # Small clusters share items; a large one has its first block in each of its items.
    together = held.where("blocks = 1").select(
        F.pmod(F.xxhash64("cluster"), F.lit(small // block + 1)).alias("home"), F.lit(-1).cast("long").alias("part"), "cluster", "set", "n", "found"
    )
    parts = F.when(F.col("block") == 0, F.sequence(F.lit(1).cast("long"), F.col("blocks") - 1)).otherwise(F.array("block"))
    apart = held.where("blocks > 1").select(F.col("cluster").alias("home"), F.explode(parts).alias("part"), "cluster", "set", "n", "found")
    links = written(_search(together.union(apart), percent), "links")
    groups = written(components(links, f"{folder}/groups"), "grouped")
    large = held.where("blocks > 1")
    if not large.isEmpty():
        # Of a large cluster's sets, those outside its largest group still have to meet all blocks.
        named = large.join(groups.withColumnRenamed("id", "set"), "set", "left")
        named = named.withColumn("component", F.coalesce("component", "set"))
        main = named.groupBy("cluster", "component").agg(F.sum("n").alias("weight"))
        main = main.groupBy("cluster").agg(F.max_by("component", F.struct("weight", "component")).alias("main"))
        named = written(named.join(main, "cluster").withColumn("left", F.col("component") != F.col("main")), "named")
        rest = named.where("left").groupBy("cluster").agg(F.ceil(F.sum("n") / block).alias("chunks"))
        named = named.join(rest, "cluster")
        every = F.sequence(F.lit(0).cast("long"), F.col("chunks") - 1)
        met = named.select("*", F.explode(every).alias("chunk")).select("*", F.col("block").alias("of"))
        asked = named.where("left").withColumn("chunk", F.pmod(F.xxhash64("set", F.lit(1)), "chunks"))
        asked = asked.select("*", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).alias("of"))
        items = met.unionByName(asked).select(
            F.col("cluster").alias("home"), (F.col("chunk") * F.col("blocks") + F.col("of")).alias("part"), "cluster", "set", "n", "found"
        )
        links = links.union(_search(items.dropDuplicates(["home", "part", "set"]), percent))
        groups = written(components(links, f"{folder}/regroups"), "regrouped")

    grouped = sets.select("set", "print").join(hopeful, "print").join(groups.withColumnRenamed("id", "set"), "set", "left")
    grouped = grouped.select("print", "id", F.coalesce("component", "set").alias("component"))
    least = grouped.groupBy("component").agg(F.min("id").alias("least"))
    grouped = written(grouped.join(least, "component").select("print", "least"), "least")
    return sized.join(grouped, "print", "left").select(
        F.col("id").alias("doc_id"), F.col("n").alias("n_shingles"), F.coalesce("least", "id").alias("component_id")
    )
