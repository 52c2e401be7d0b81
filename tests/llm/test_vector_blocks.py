"""Vector search: exact ranks and scores, and how often a vector is sent."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from tidesync.llm import neighbours


@pytest.fixture(scope="module")
def vectors() -> np.ndarray:
    found = np.random.default_rng(8).integers(-9, 10, (1200, 8)).astype(float)
    found[300:340] = found[300]
    return found


@pytest.fixture(scope="module")
def table(spark, vectors):
    return spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<float>")


def test_ranks_and_scores_equal_comparing_all_pairs_in_any_blocks(table, vectors):
    # With every query as a probe and no miss allowed, the visits reach all true neighbours.
    asks = F.col("vec_id") % 20 == 0
    small = neighbours.search(table, asks, recall=1.0, block=64).collect()
    assert sorted(small) == sorted(neighbours.search(table, asks, recall=1.0).collect())
    got = {(r.query_id, r["rank"]): (r.vec_id, r.score) for r in small}
    assert len(got) == 60 * 20
    for q in range(0, 1200, 20):
        score = vectors @ vectors[q]
        others = np.delete(np.arange(1200), q)
        best = others[np.lexsort((others, -score[others]))][:20]
        assert [got[q, k] for k in range(1, 21)] == [(i, score[i]) for i in best]


def test_a_vector_is_sent_once_for_each_block_of_its_visitors(spark):
    # 40 leaves of 100 vectors; each of 800 queries visits two, and leaf 0 gets every tenth visit more.
    indexed = spark.range(4000).selectExpr("id as key", "array(1D) as vector", "id % 40 as leaf")
    routed = spark.range(800).selectExpr(
        "id as key", "array(1D) as vector", "0D as least", "array(id % 38 + 1, if(id % 10 = 0, 0, 39)) as leaves"
    )
    queries, vectors = neighbours.meetings(routed, indexed, 32)
    sent = {r.leaf: r["count"] / 100 for r in vectors.groupBy("leaf").count().collect()}
    # 80 queries visit leaf 0, 720 leaf 39, and 21 or 22 each of the others.
    assert sent == {0: 3, 39: 23} | {leaf: 1 for leaf in range(1, 39)}
    assert queries.count() == 2 * 800 * 4
    met = queries.alias("q").join(vectors.alias("v"), ["leaf", "block", "asking"])
    assert met.count() == met.select("q.key", "v.key").distinct().count() == 2 * 800 * 100
