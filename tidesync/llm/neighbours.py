"""Nearest vectors by inner product, through a hierarchical k-means tree.

A tree fitted on a bounded sample splits the space into leaves, and every
vector is put into one.  A query visits leaves best first, through a priority
queue of branches ordered by their distance.  How many leaves it visits is
calibrated: for some queries the true neighbours are found by brute force, and
the visits are widened until the wished share of them is reached.

Equal vectors are indexed once, so a vector that a third of all rows share
costs no more than any other.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidesync.session import new_run_dir

#: Children of an inner node.
BRANCHES = 8
#: Vectors, and queries, that one task compares at a time.
BLOCK = 4096


@dataclass
class Node:
    centre: np.ndarray
    children: list[Node] = field(default_factory=list)
    leaf: int = -1


@dataclass
class Tree:
    """Clusters of vectors, lifted by one coordinate so that all have the same
    length: the largest inner product is then the smallest distance."""

    root: Node
    leaves: int
    reach: float

    def lift(self, vectors: np.ndarray) -> np.ndarray:
        rest = np.sqrt(np.maximum(self.reach**2 - (vectors**2).sum(axis=1), 0))
        return np.column_stack((vectors, rest))

    def place(self, vectors: np.ndarray) -> np.ndarray:
        """The leaf of each vector, by the nearest branch at every node."""
        lifted, out = self.lift(vectors), np.zeros(len(vectors), np.int64)
        waiting = [(self.root, np.arange(len(vectors)))]
        while waiting:
            node, rows = waiting.pop()
            if not node.children:
                out[rows] = node.leaf
                continue
            nearest = _nearest(lifted[rows], np.stack([c.centre for c in node.children]))
            waiting += [(c, rows[nearest == k]) for k, c in enumerate(node.children) if (nearest == k).any()]
        return out

    def visits(self, query: np.ndarray) -> Iterator[int]:
        """Leaves from the most promising on."""
        query = np.append(query, 0.0) / max(np.linalg.norm(query), 1e-300) * self.reach
        waiting, order = [(0.0, 0, self.root)], 1
        while waiting:
            _, _, node = heapq.heappop(waiting)
            if not node.children:
                yield node.leaf
            for child in node.children:
                heapq.heappush(waiting, (float(((query - child.centre) ** 2).sum()), order, child))
                order += 1


def _nearest(vectors: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return np.argmin((centres**2).sum(axis=1) - 2 * vectors @ centres.T, axis=1)


def grow_tree(sample: np.ndarray, leaf_size: int, reach: float) -> Tree:
    """Cluster a sample, and each cluster again, down to ``leaf_size``."""
    random = np.random.default_rng(7)
    tree = Tree(Node(np.zeros(sample.shape[1] + 1)), 0, reach)
    waiting = [(tree.root, tree.lift(sample))]
    while waiting:
        node, own = waiting.pop()
        if len(own) > leaf_size:
            centres = own[random.choice(len(own), BRANCHES, replace=False)]
            for _ in range(10):
                nearest = _nearest(own, centres)
                centres = np.stack(
                    [own[nearest == k].mean(axis=0) if (nearest == k).any() else c for k, c in enumerate(centres)]
                )
            nearest = _nearest(own, centres)
            groups = [(c, own[nearest == k]) for k, c in enumerate(centres) if (nearest == k).any()]
            if len(groups) > 1:
                node.children = [Node(c) for c, _ in groups]
                waiting += [(child, rows) for child, (_, rows) in zip(node.children, groups)]
                continue
        node.leaf, tree.leaves = tree.leaves, tree.leaves + 1
    return tree


def _usable(vector: Column, size: int) -> Column:
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vector.isNotNull() & (F.size(vector) == size) & finite & F.exists(vector, lambda x: x != 0)


def _matrix(column: pd.Series) -> np.ndarray:
    return np.array(column.tolist(), np.float64)


def _best(queries: np.ndarray, vectors: np.ndarray, keys: np.ndarray, most: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each query its ``most`` nearest vectors, ties by smaller key."""
    for begin in range(0, len(queries), 256):
        near = queries[begin : begin + 256] @ vectors.T
        for row, scores in enumerate(near, begin):
            at = np.arange(len(scores))
            if len(at) > most:
                least = np.partition(scores, -most)[-most]
                at = np.flatnonzero(scores >= least - 1e-9 * max(1.0, abs(least)))
            # Summed in a fixed order, so that a pair scores alike in any block.
            exact = (vectors[at] * queries[row]).sum(axis=1)
            order = np.lexsort((keys[at], -exact))[:most]
            yield row, at[order], exact[order]


def search(
    vectors: DataFrame,
    is_query: Column,
    nearest: int = 20,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    sample: int = 20_000,
    recall: float = 0.97,
    probes: int = 200,
    block: int = BLOCK,
) -> DataFrame:
    """The ``nearest`` rows of each query row, itself left out.

    Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``, the
    inner product in double precision; ties go to the smaller id.  The tree is
    fitted on at most ``sample`` vectors, every vector is indexed, and the
    number of visits is set so that ``probes`` queries find the share
    ``recall`` of their true neighbours.  A task compares at most about
    ``block`` vectors with as many queries.  Vectors that are null, zero, of
    another length than most, or hold a null or a non-finite number take no
    part, nor do rows without an id; repeated rows count once.
    """
    spark = vectors.sparkSession
    rows = vectors.select(
        F.col(id_col).alias("id"), F.col(vector_col).cast("array<double>").alias("vector"), is_query.alias("asks")
    ).where("id is not null")
    sizes = rows.groupBy(F.size("vector").alias("size")).count().where("size > 0")
    size = (sizes.orderBy(F.desc("count"), "size").first() or [0])[0]
    folder = new_run_dir(spark, "neighbours")
    rows = rows.where(_usable(F.col("vector"), size))
    # A distinct vector stands for its rows; no query needs more than this many
    # of them, and Spark drops the others before the shuffle.
    by_vector = Window.partitionBy("vector").orderBy("id")
    kept = rows.select("id", "vector").withColumn("n", F.dense_rank().over(by_vector)).where(F.col("n") <= nearest + 1)
    distinct = kept.groupBy("vector").agg(F.sort_array(F.collect_set("id")).alias("ids"))
    distinct.withColumn("key", F.col("ids")[0]).write.parquet(f"{folder}/distinct")
    distinct = spark.read.parquet(f"{folder}/distinct")
    length = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x))
    count, reach = distinct.agg(F.count("*"), F.max(length)).first()
    schema = "query_id long, rank int, vec_id long, score double"
    if not count:
        return spark.createDataFrame([], schema)

    chosen = distinct.orderBy(F.xxhash64("key"), "key").limit(sample).select("vector").toPandas()
    # The number of leaves grows with the square root of the vectors.
    leaf_size = max(16, int(len(chosen) / max(1.0, count**0.5 / 4)))
    tree = spark.sparkContext.broadcast(grow_tree(_matrix(chosen["vector"]), leaf_size, float(reach) * (1 + 1e-9)))

    def place(parts: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            if len(part):
                yield part.assign(leaf=tree.value.place(_matrix(part["vector"])))

    distinct.select("key", "vector").mapInPandas(place, "key long, vector array<double>, leaf long").write.parquet(
        f"{folder}/leaves"
    )
    indexed = spark.read.parquet(f"{folder}/leaves")
    asked = rows.where("asks").join(distinct.select("vector", "key"), "vector").select("id", "key").distinct()
    asked.write.parquet(f"{folder}/asked")
    asked = spark.read.parquet(f"{folder}/asked")
    asking = distinct.select("key", "vector").join(asked, "key", "left_semi")
    visits = _calibrate(indexed, asking, tree, nearest + 1, recall, probes)

    sizes = dict(indexed.groupBy("leaf").count().collect())

    # What a query finds among the sample's vectors in the leaves that it visits
    # bounds what it can still use from these leaves.
    placed = indexed.orderBy(F.xxhash64("key"), "key").limit(sample).select("vector", "leaf").toPandas()
    known = spark.sparkContext.broadcast((_matrix(placed["vector"]), placed["leaf"].to_numpy()))

    def visited(vector: np.ndarray) -> list[int]:
        """The best leaves, and more while they hold too few vectors."""
        leaves, held = [], 0
        for leaf in tree.value.visits(vector):
            if len(leaves) >= visits and held > nearest:
                break
            leaves.append(leaf)
            held += sizes.get(leaf, 0)
        return leaves

    def enough(vector: np.ndarray, leaves: list[int]) -> float:
        vectors, leaf = known.value
        score = (vectors @ vector)[np.isin(leaf, leaves)]
        return float(np.partition(score, -nearest - 1)[-nearest - 1]) if len(score) > nearest else -np.inf

    def route(parts: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            queries = [np.array(v) for v in part["vector"]]
            leaves = [visited(v) for v in queries]
            yield part.assign(least=[enough(*x) for x in zip(queries, leaves)], leaves=leaves)

    routed = asking.mapInPandas(route, "key long, vector array<double>, least double, leaves array<long>")
    routed.write.parquet(f"{folder}/routed")
    queries, blocks = meetings(spark.read.parquet(f"{folder}/routed"), indexed, block)

    def compare(queries: pd.DataFrame, own: pd.DataFrame) -> pd.DataFrame:
        if not len(queries) or not len(own):
            return pd.DataFrame({"query": [], "key": [], "score": []})
        keys = own["key"].to_numpy()
        found = list(_best(_matrix(queries["vector"]), _matrix(own["vector"]), keys, nearest + 1))
        query = np.repeat([row for row, _, _ in found], [len(at) for _, at, _ in found])
        score, least = np.concatenate([score for _, _, score in found]), queries["least"].to_numpy()[query]
        useful = score >= least - 1e-9 * np.maximum(1.0, np.abs(least))
        return pd.DataFrame(
            {
                "query": queries["key"].to_numpy()[query[useful]],
                "key": keys[np.concatenate([at for _, at, _ in found])[useful]],
                "score": score[useful],
            }
        )

    at = ["leaf", "block", "asking"]
    near = queries.groupBy(*at).cogroup(blocks.groupBy(*at)).applyInPandas(compare, "query long, key long, score double")
    by_query = Window.partitionBy("query").orderBy(F.desc("score"), "key")
    near = near.withColumn("n", F.row_number().over(by_query)).where(F.col("n") <= nearest + 1)
    by_row = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        asked.select(F.col("id").alias("query_id"), F.col("key").alias("query"))
        .join(near.select("query", "key", "score"), "query")
        .join(distinct.select("key", "ids"), "key")
        .select("query_id", "score", F.explode("ids").alias("vec_id"))
        .where("vec_id != query_id")
        .withColumn("rank", F.row_number().over(by_row))
        .where(F.col("rank") <= nearest)
        .select(F.col("query_id").cast("long"), "rank", F.col("vec_id").cast("long"), "score")
    )


def meetings(routed: DataFrame, indexed: DataFrame, block: int) -> tuple[DataFrame, DataFrame]:
    """Queries and vectors, each with the ``leaf``, ``block`` and ``asking`` where they meet.

    The vectors of a leaf are dealt into blocks, and so are the queries that
    visit it.  A vector is sent once for each block of its own leaf's visitors,
    and not at all where nobody comes.
    """
    visits = routed.withColumn("leaf", F.explode("leaves")).drop("leaves")
    # One row for each leaf; the tree has fewer of them than its sample has vectors.
    sizes = indexed.groupBy("leaf").agg(F.ceil(F.count("*") / block).cast("int").alias("blocks"))
    visitors = visits.groupBy("leaf").agg(F.ceil(F.count("*") / block).cast("int").alias("askings"))
    plan = F.broadcast(sizes.join(visitors, "leaf"))

    def every(n: str) -> Column:
        return F.explode(F.sequence(F.lit(0), F.col(n) - 1))

    def dealt(n: str) -> Column:
        return F.pmod(F.xxhash64("key"), F.col(n)).cast("int")

    queries = visits.join(plan, "leaf").withColumn("asking", dealt("askings")).withColumn("block", every("blocks"))
    vectors = indexed.join(plan, "leaf").withColumn("block", dealt("blocks")).withColumn("asking", every("askings"))
    return queries.drop("blocks", "askings"), vectors.drop("blocks", "askings")


def _calibrate(indexed: DataFrame, asking: DataFrame, tree, most: int, recall: float, probes: int) -> int:
    """Leaves that a query must visit to find ``recall`` of its neighbours.

    At most ``probes`` queries are compared with every vector; what counts is
    how late each one comes to the leaves of its true neighbours.
    """
    chosen = asking.orderBy(F.xxhash64("key", F.lit(1)), "key").limit(probes).toPandas()
    if not len(chosen):
        return 1
    queries = _matrix(chosen["vector"])

    def compare(parts: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            if len(part):
                keys, leaves = part["key"].to_numpy(), part["leaf"].to_numpy()
                found = list(_best(queries, _matrix(part["vector"]), keys, most))
                query = np.repeat([row for row, _, _ in found], [len(at) for _, at, _ in found])
                at = np.concatenate([at for _, at, _ in found])
                score = np.concatenate([score for _, _, score in found])
                yield pd.DataFrame({"query": query, "key": keys[at], "leaf": leaves[at], "score": score})

    by_query = Window.partitionBy("query").orderBy(F.desc("score"), "key")
    true = (
        indexed.mapInPandas(compare, "query long, key long, leaf long, score double")
        .withColumn("n", F.row_number().over(by_query))
        .where(F.col("n") <= most)
        .select("query", "leaf")
        .toPandas()
    )
    turns = [{leaf: turn for turn, leaf in enumerate(tree.value.visits(q), 1)} for q in queries]
    late = np.sort([turns[query][leaf] for query, leaf in zip(true["query"], true["leaf"])])
    return int(late[min(len(late) - 1, int(np.ceil(recall * len(late))))])
