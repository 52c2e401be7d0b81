"""The text queries and the corpus pipeline over whole tables."""

from __future__ import annotations

import hashlib
import re
import zlib

import pytest

import corpus_pipeline
from tidesync.llm import jobs


@pytest.fixture(scope="module")
def texts(spark, sf001) -> dict[int, str]:
    return {r.doc_id: r.text or "" for r in spark.read.parquet(f"{sf001}/documents.parquet").collect()}


def by_id(rows, texts) -> dict:
    """Rows by document, of which there is one each."""
    found = rows.collect()
    assert sorted(r.doc_id for r in found) == sorted(texts)
    return {r.doc_id: r for r in found}


def digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def words(text: str) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text)


@pytest.mark.parametrize("query, of, left_out", [(jobs.quality_scores, 4, 2), (jobs.toxicity_scores, 3, 1)])
def test_scores_mark_held_out_rows_and_predict_by_the_limit(spark, sf001, texts, query, of, left_out):
    for i, r in by_id(query(spark, sf001), texts).items():
        assert r.held_out == (zlib.crc32(str(i).encode()) % of == left_out)
        assert 0 <= r.score <= 1 and r.predicted == int(r.score >= 0.7)


def test_probabilities_mark_held_out_rows(spark, sf001, texts):
    for i, r in by_id(jobs.text_probabilities(spark, sf001), texts).items():
        assert r.held_out == (zlib.crc32(str(i).encode()) % 10 == 0)
        assert r.n_tokens == len(words(texts[i])) + 1 and r.n_known <= r.n_tokens and r.score < 0


def test_digests_of_decoded_and_restored_texts(spark, sf001, texts):
    decoded = by_id(jobs.subword_digests(spark, sf001), texts)
    restored = by_id(jobs.fill_in_examples(spark, sf001), texts)
    for i, text in texts.items():
        assert decoded[i].decoded_sha256 == restored[i].restored_sha256 == digest(text)


def test_digests_of_kept_words(spark, sf001, texts):
    first: dict[tuple, int] = {}
    for i in sorted(texts):
        own = words(texts[i])
        for k in range(len(own) - 49):
            first.setdefault(tuple(own[k : k + 50]), i)
    for i, r in by_id(jobs.removed_repeats(spark, sf001), texts).items():
        own = words(texts[i])
        gone = {at for k in range(len(own) - 49) if first[tuple(own[k : k + 50])] < i for at in range(k, k + 50)}
        kept = " ".join(w for at, w in enumerate(own) if at not in gone)
        assert (r.n_words, r.n_removed, r.kept_sha256) == (len(own), len(gone), digest(kept))


@pytest.mark.parametrize("query, size", [(jobs.duplicate_groups, 4), (jobs.similar_groups, 5)])
def test_groups_equal_comparing_all_pairs(spark, sf001, texts, query, size):
    sets = {}
    for i, text in texts.items():
        own = words(re.sub("[A-Z]", lambda m: m[0].lower(), text))
        sets[i] = {tuple(own[k : k + size]) for k in range(max(1, len(own) - size + 1))} if own else set()
    least = {i: i for i in texts}

    def root(i: int) -> int:
        while least[i] != i:
            i = least[i]
        return i

    ids = sorted(texts)
    for n, a in enumerate(ids):
        for b in ids[n + 1 :]:
            shared = len(sets[a] & sets[b])
            if shared and 100 * shared >= 80 * (len(sets[a]) + len(sets[b]) - shared):
                low, high = sorted((root(a), root(b)))
                least[high] = low
    for i, r in by_id(query(spark, sf001), texts).items():
        assert (r.n_shingles, r.component_id) == (len(sets[i]), root(i))
        assert size == 5 or r.kept == (root(i) == i)


def test_pages_follow_the_longest_rule(spark, sf001):
    for r in jobs.judge_pages(spark, sf001).collect():
        fits = [
            (len(host) + len(path), host + path, verdict)
            for host, path, verdict in jobs.PAGE_RULES
            if f".{r.host}".endswith(f".{host}") and r.path.startswith(path)
        ]
        if fits:
            assert (r.rule, r.verdict) == max(fits)[1:]
        else:
            assert r.rule is None and r.verdict in ("allow", "block")


def test_pipeline_keeps_one_clean_copy_of_each_document(spark, sf001, texts):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, sf001)
        assert kept.columns == docs.columns
    rows = corpus_pipeline.run(spark, sf001).collect()
    ids = [r.doc_id for r in rows]
    assert 0 < len(ids) == len(set(ids)) < len(texts) and set(ids) <= set(texts)
    assert len({r.text for r in rows if r.text}) == len([r for r in rows if r.text])
    assert not [r for r in rows if re.search(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", r.text)]
