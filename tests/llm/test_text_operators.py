"""Text operators against brute force, exact round trips and held-out labels.

All texts, addresses and labels here are made up for the tests.
"""

from __future__ import annotations

import hashlib
import os
import random
import re
import time

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tidesync.llm import (
    byte_pairs,
    language_model,
    leaks,
    near_duplicates,
    neighbours,
    privacy,
    quality,
    repeats,
    toxicity,
    url_rules,
)

RANDOM = random.Random(5)
VOCABULARY = ["".join(RANDOM.choice("aeioust") for _ in range(RANDOM.randint(2, 6))) for _ in range(400)]
ODD = [None, "", " \n ", "one", "one", "ÀÉ 日本語 x\u00a0y 🎉", "a" * 5000, "to " * 300]


def prose(n: int) -> list[str]:
    return [RANDOM.choice(VOCABULARY) for _ in range(n)]


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


@pytest.fixture(scope="module")
def texts() -> list[tuple[int, str | None]]:
    """Prose with exact copies, edited copies and shared passages, and odd rows."""
    passage, out = " ".join(prose(70)), []
    for _ in range(25):
        base = prose(RANDOM.randint(30, 200))
        edited = [w if RANDOM.random() > 0.02 else "changed" for w in base]
        out += [" ".join(base), " ".join(base).upper(), " ".join(edited), " ".join(base[:20]) + " " + passage]
    out += [out[0]] * 5 + ODD
    RANDOM.shuffle(out)
    return list(enumerate(out))


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, "x", 1) for i, t in texts]
    return spark.createDataFrame(rows, "doc_id long, text string, score string, leaks int").repartition(3)


def empty(spark):
    return spark.createDataFrame([], "doc_id long, text string")


def test_encoding_equals_the_library_and_decodes_to_the_text(docs, texts):
    import tiktoken

    pieces = byte_pairs.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    pattern = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
    library = tiktoken.Encoding(
        "own", pat_str=pattern, mergeable_ranks={p: i for i, p in enumerate(pieces)}, special_tokens={}
    )
    encoded = byte_pairs.encode(docs)
    assert {r.doc_id: r.ids for r in encoded.collect()} == {i: library.encode_ordinary(t or "") for i, t in texts}
    assert {r.doc_id: bytes(r.data).decode() for r in byte_pairs.decode(encoded).collect()} == {
        i: t or "" for i, t in texts
    }
    assert byte_pairs.encode(empty(docs.sparkSession)).count() == 0


def test_groups_equal_comparing_all_pairs(docs, texts):
    def found(text, size=4):
        own = words(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        return {tuple(own[k : k + size]) for k in range(max(1, len(own) - size + 1))} if own else set()

    sets, group = {i: found(t) for i, t in texts}, {i: i for i, _ in texts}
    for _ in range(len(texts)):
        before = dict(group)
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                    group[a] = min(group[a], group[b])
        if group == before:
            break
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates.group(docs, size=4).collect()}
    assert got == {i: (len(sets[i]), group[i]) for i in sets}
    assert near_duplicates.group(empty(docs.sparkSession)).count() == 0


def test_groups_of_a_family_around_the_threshold(spark):
    """Edited copies of one text, many of them just too far apart to link."""
    base, family = prose(150), []
    for i in range(150):
        share = RANDOM.choice([0.01, 0.03, 0.05])
        family.append((i, " ".join(f"{w}{i % 40}" if RANDOM.random() < share else w for w in base)))
    sets = {i: {tuple(text.split()[k : k + 4]) for k in range(len(base) - 3)} for i, text in family}
    group = {i: i for i in sets}
    for a in sets:
        for b in range(a):
            if 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]) and group[a] != group[b]:
                low, high = sorted((group[a], group[b]))
                group = {i: low if g == high else g for i, g in group.items()}
    assert 10 < len(set(group.values())) < 140
    found = near_duplicates.group(spark.createDataFrame(family, "doc_id long, text string"), size=4)
    assert {r.doc_id: r.component_id for r in found.collect()} == group


def test_removed_words_equal_comparing_all_windows(docs, texts):
    seen, expected = {}, {}
    for i, text in texts:
        own = words(text)
        gone = [False] * len(own)
        for k in range(len(own) - 49):
            if seen.setdefault(tuple(own[k : k + 50]), i) < i:
                gone[k : k + 50] = [True] * 50
        expected[i] = (len(own), sum(gone), " ".join(w for w, g in zip(own, gone) if not g))
    got = {r.doc_id: (r.n_words, r.n_removed, r.kept) for r in repeats.remove_repeats(docs).collect()}
    assert got == expected
    assert repeats.remove_repeats(empty(docs.sparkSession)).count() == 0


def test_spans_equal_plain_patterns():
    patterns = (
        r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        r"[0-9]([\x20-]?[0-9])+",
        r"\+[0-9][\x20().0-9-]+[0-9]",
    )
    valid = (
        lambda x, d: True,
        lambda x, d: all(int(p) <= 255 for p in x.split(".")),
        lambda x, d: 14 <= len(d) <= 19 and privacy._luhn(d),
        lambda x, d: 10 <= len(d) <= 15,
    )
    for _ in range(5000):
        text = "".join(RANDOM.choice("ab@@..--1234567890 +()%é") for _ in range(RANDOM.randint(0, 60)))
        expected = sorted(
            (m.start(), kind, m.end())
            for kind, pattern in enumerate(patterns)
            for m in re.finditer(pattern, text)
            if valid[kind](m[0], re.sub("[^0-9]", "", m[0]))
        )
        assert privacy.find_spans(text) == expected


def test_terms_that_reveal_a_value_go_with_it(spark):
    # A made-up nickname beside a made-up address, in ever new contexts.
    rows = [" ".join(prose(9) + ["Zorblax", "zb@mail.example"] + prose(9)) for _ in range(12)]
    rows += [" ".join(prose(40)) for _ in range(40)] + [None, ""]
    docs = spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string")
    got = {r.doc_id: r.text for r in privacy.sanitise(docs).collect()}
    assert len(got) == len(rows)
    assert all("zorblax" not in (t or "").lower() and "zb@" not in (t or "") for t in got.values())
    assert all(got[i] == rows[i] for i in range(12, len(rows)))
    report = {r.doc_id: r for r in privacy.report(docs).collect()}
    assert report[0].n_email == 1 and report[53].base_sha256 == hashlib.sha256(b"").hexdigest()
    assert privacy.report(empty(spark)).count() == 0


def test_test_items_are_found_and_others_left(spark):
    items = [(i, " ".join(prose(RANDOM.randint(20, 90))) + ".") for i in range(30)] + [(98, ""), (99, None)]
    rows = [" ".join(prose(150)) for _ in range(60)]
    expected = set()
    for i in range(0, 60, 4):
        rows[i] += " " + items[i // 2][1].upper() + " " + " ".join(prose(50))
        expected.add((i, i // 2))
    docs = spark.createDataFrame(list(enumerate(rows + ODD)), "doc_id long, text string")
    table = spark.createDataFrame(items, "item_id long, text string")
    assert {(r.doc_id, r.item_id) for r in leaks.pairs(docs, table).collect()} == expected
    assert leaks.pairs(docs, table.limit(0)).count() == 0


def test_index_search_finds_all_above_the_threshold():
    source = np.random.default_rng(1)
    index = leaks.Index([source.integers(1, 300, 40).astype(np.uint64) for _ in range(200)])
    for _ in range(40):
        terms = np.unique(source.integers(0, len(index.terms), 90))
        score = np.zeros(len(index.item))
        for t in terms:
            own = slice(index.bounds[t], index.bounds[t + 1])
            score[index.segment[own]] += index.impact[own]
        assert [s for s, _ in index.search(terms, 0.4)] == np.flatnonzero(score >= 0.4).tolist()


def test_vector_search_reaches_the_wished_recall(spark):
    source = np.random.default_rng(2)
    vectors = source.normal(size=(1500, 16)).round(2)
    vectors[200:500] = vectors[200]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(1500, None), (1501, [0.0] * 16), (1502, [float("nan")] * 16)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    got: dict[int, list[int]] = {}
    for r in neighbours.search(table, F.col("vec_id") % 20 == 0).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append(r.vec_id)
    exact, hits = vectors.astype(np.float32).astype(float), 0
    for q in range(0, 1500, 20):
        score = (exact * exact[q]).sum(axis=1)
        score[q] = -np.inf
        hits += len(set(np.lexsort((np.arange(1500), -score))[:20]) & set(got[q]))
    assert len(got) == 75 and hits >= 0.9 * 75 * 20
    assert neighbours.search(table.limit(0), F.lit(True)).count() == 0


def test_every_query_returns_as_many_vectors_as_wished(spark):
    vectors = np.random.default_rng(6).normal(size=(1500, 16))
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    for recall in (0.1, 0.8):
        found = neighbours.search(table, F.col("vec_id") % 20 == 0, recall=recall).groupBy("query_id").count()
        assert [r["count"] for r in found.collect()] == [20] * 75


def test_url_rules_equal_trying_every_rule(spark):
    rules = [("com", "/", "allow"), ("a.com", "/en/", "block"), ("b.a.com", "/en/", "allow"), ("net", "/fr/", "block")]
    hosts, paths = ["a.com", "B.a.com", "c.b.a.com", "xa.com", "net", "q.NET"], ["", "/", "/en/1", "/en", "/fr/?q#z"]
    urls = [f"http://{h}{p}" for h in hosts for p in paths] + [None, "", "no-scheme", "x://", "http://a.com?://b"]
    table = spark.createDataFrame([(i, u, "own") for i, u in enumerate(urls)], "page_id long, url string, rule string")
    for r in url_rules.judge_urls(table, spark.createDataFrame(rules, "host string, path string, verdict string")).collect():
        m = re.match(r"(?s).*?://([^/?#]*)([^?#]*)", urls[r.page_id] or "")
        host, path = (m[1].lower(), m[2]) if m else ("", "")
        fits = [(len(h + p), h + p, v) for h, p, v in rules if f".{host}".endswith(f".{h}") and path.startswith(p)]
        _, rule, verdict = max(fits, default=(0, None, "allow"))
        assert (r.host, r.path, r.rule, r.verdict) == (host, path, rule, verdict)


def test_classifiers_on_held_out_texts(spark):
    rows = []
    for i in range(600):
        own, bad, rude = prose(60), i % 3 == 0, i % 4 == 0
        own = [f"{w}***" for w in own] if bad else own
        rows.append((i, " ".join(own + ["blorch"] * (2 * rude)), int(not bad), int(rude)))
    table = spark.createDataFrame(rows, "doc_id long, text string, quality int, toxic int")
    for module, label in ((quality, "quality"), (toxicity, "toxic")):
        model = module.fit(table.select("doc_id", "text"), table.where("doc_id < 400"))
        scored = module.score(table, model, score_col="found").where("doc_id >= 400").collect()
        assert np.mean([(r.found >= 0.7) == bool(r[label]) for r in scored]) > 0.97
        odd = spark.createDataFrame([(i, t) for i, t in enumerate(ODD)], "doc_id long, text string")
        assert all(0 <= r.found <= 1 for r in module.score(odd, model, score_col="found").collect())
        assert module.score(odd, module.fit(odd, table.limit(0)), score_col="found").where("found = 0.5").count() == len(ODD)


def test_model_slopes_and_base_score(docs, texts):
    size = 500
    often = 1e4 / np.arange(1, size + 1)
    weights = {name: x.astype(np.float64) for name, x in language_model.initial_weights(often).items()}
    inputs, targets, real = language_model.windows(np.random.default_rng(0).integers(0, size, 60), size)

    def loss():
        return -(language_model.subword_scores(weights, inputs, targets) * real).sum() / real.sum()

    for name, slope in language_model.slopes(weights, inputs, targets, real).items():
        for at in np.random.default_rng(1).integers(0, slope.size, 12):
            value, ends = weights[name].flat[at], []
            for step in (1e-5, -1e-5):
                weights[name].flat[at] = value + step
                ends.append(loss())
            weights[name].flat[at] = value
            assert abs(slope.flat[at] - (ends[0] - ends[1]) / 2e-5) < 1e-5, name
    counts: dict = {}
    for i, t in texts:
        for w in [*words(re.sub("[A-Z]", lambda m: m[0].lower(), t or "")), 0] if i % 5 else []:
            counts[w] = counts.get(w, 0) + 1
    total, distinct = sum(counts.values()), len(counts)
    for r in language_model.score(docs, F.col("doc_id") % 5 != 0).collect():
        own = [*words(re.sub("[A-Z]", lambda m: m[0].lower(), texts[r.doc_id][1] or "")), 0]
        base = sum(np.log10((counts.get(w, 0) + 0.1) / (total + 0.1 * (distinct + 1))) for w in own)
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(own), sum(w in counts for w in own), total)
        assert abs(r.base_score - base) < 1e-6 and r.score < 0


def test_scores_equal_reading_subword_by_subword():
    size, source = 700, np.random.default_rng(6)
    w = language_model.initial_weights(1e4 / np.arange(1, size + 1))
    model = language_model.Model(w, source.permutation(size))
    texts = [source.integers(0, size - 1, n) for n in (0, 1, 24, 75)]

    def share(scores, at):
        return np.exp(scores[at]) / np.exp(scores).sum()

    classes = language_model.class_of(np.arange(size))
    for text, got in zip(texts, model.score(texts)):
        line = [size] * (language_model.CONTEXT + 1) + list(model.number[[*text, size - 1]])
        total = 0.0
        for i in range(len(text) + 1):
            end = i + language_model.CONTEXT + 1
            past = line[i // language_model.STEP * language_model.STEP : end]
            x = np.array([w["embed"][s] + w["place"][p] for p, s in enumerate(past)], float)
            pull = np.exp(x @ w["key"] @ (x[-1] @ w["query"]) / language_model.WIDTH**0.5)
            seen = pull / pull.sum() @ (x @ w["value"]) + x[-1]
            state = np.maximum(seen @ w["up"], 0) @ w["down"]
            own = np.flatnonzero(classes == classes[line[end]])
            total += np.log10(share(state @ w["out"] + w["class_bias"], classes[line[end]]))
            total += np.log10(share(w["embed"][own] @ state + w["bias"][own], line[end] - own[0]))
        assert abs(got - total) < 1e-4 * abs(total)


def test_model_learns_from_whole_texts(spark):
    # A made-up text in which every word fills a page of its own.
    own = [" water", " house", " green", " music", " night", " paper", " river", " stone", " table", " white"]
    docs = spark.createDataFrame([(1, "".join(w * 300 for w in own))], "doc_id long, text string")
    model, ranks = language_model.fit(docs), byte_pairs.shared_ranks(docs, None).value
    data = np.frombuffer("".join(own).encode(), np.uint8)
    ids, _ = byte_pairs.merge_words(data, np.cumsum([0, *map(len, own)]), ranks)
    assert set(model.number[ids]) == set(range(len(own)))


def test_portions_of_a_long_text_equal_its_windows(monkeypatch):
    text = np.random.default_rng(4).integers(0, 90, 1000)
    monkeypatch.setattr(language_model, "HELD", 5 * language_model.STEP)
    parts = list(language_model.portions([text, text[:7]], 90))
    whole = [language_model.windows(text, 90), language_model.windows(text[:7], 90)]
    assert len(parts) > 5
    assert all((np.concatenate(a) == np.concatenate(b)).all() for a, b in zip(zip(*parts), zip(*whole)))


def test_names_beside_a_value_with_few_mentions_are_judged(spark):
    # A made-up nickname beside a made-up address in three contexts, one of them copied.
    rows = [" ".join([*prose(9), "Quimbert", "qb@mail.example", *prose(9)]) for _ in range(3)]
    rows += rows[:1] * 5 + [" ".join(prose(40)) for _ in range(200)]
    docs = spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string")
    got = {r.doc_id: r.text for r in privacy.sanitise(docs).collect()}
    assert not [t for t in got.values() if "Quimbert" in t]
    assert all(got[i] == rows[i] for i in range(8, len(rows)))


def test_revealing_terms_go_wherever_they_stand(spark):
    # A made-up nickname beside a made-up address, far from it, and in a text without it.
    rows = [" ".join([*prose(9), "Zorblax", "zb@mail.example", *prose(9)]) for _ in range(12)]
    rows += ["é 🎉 " + rows.pop() + " zorblax", "日本 (Zorblax) " + " ".join(prose(9)), f"{VOCABULARY[0]} zorblax@other.example"]
    plain = [" ".join(prose(40)) for _ in range(200)]
    docs = spark.createDataFrame(list(enumerate(rows + plain)), "doc_id long, text string")
    got = {r.doc_id: r.text for r in privacy.sanitise(docs).collect()}
    assert not [t for t in got.values() if "zorblax" in t.lower()]
    assert re.fullmatch(r"日本 \((\[term\])?\) .*", got[12]) and got[12].endswith(rows[12][15:])
    assert got[13] == f"{VOCABULARY[0]} [email]" and [got[i] for i in range(14, len(got))] == plain


def test_revealing_names_may_begin_with_any_capital(spark):
    # Made-up names that never occur in small letters, beside made-up addresses.
    rows = [" ".join([*prose(9), name, f"{at}@mail.example", *prose(9)]) for name, at in (("Élodarn", "e"), ("Жорблак", "z")) for _ in range(12)]
    docs = spark.createDataFrame(list(enumerate(rows + [" ".join(prose(40)) for _ in range(40)])), "doc_id long, text string")
    assert not [r.text for r in privacy.sanitise(docs).collect() if "lodarn" in r.text or "орблак" in r.text]


def test_harmless_words_stay_however_large_the_corpus(spark):
    # "harbour" stands beside a made-up address in three texts and away from it in seventeen.
    beside = [" ".join([*prose(9), "harbour", "port@mail.example", *prose(9)]) for _ in range(3)]
    away = [" ".join([*prose(9), "harbour", *prose(9)]) for _ in range(17)]
    other = [" ".join(f"other{k * 400 + i}" for i in range(400)) for k in range(500)]
    seen = []
    for more in ([], other):
        docs = spark.createDataFrame(list(enumerate(beside + away + more)), "doc_id long, text string")
        got = {r.doc_id: r.text for r in privacy.sanitise(docs).collect()}
        assert len(got) == len(beside + away + more) and all("harbour" in got[i] for i in range(20))
        seen.append([got[i] for i in range(20)])
    assert seen[0] == seen[1]


def test_contexts_of_many_addresses_take_linear_time():
    text = " ".join(f"word{k} user{k}@mail.example" for k in range(8000))
    start = time.process_time()
    found = list(privacy.contexts(text, privacy.find_spans(text)))
    assert len(found) > 8000 and {term for term, *_ in found} == {f"word{k}" for k in range(8000)}
    assert time.process_time() - start < 5


def test_an_item_of_few_words_is_only_a_leak_as_a_whole_text(spark):
    texts = ["the harbour lies there", "Harbour!", "harbour", "two words", "say two words now", "", None]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    items = spark.createDataFrame([(1, "harbour"), (2, "two words")], "item_id long, text string")
    assert {(r.doc_id, r.item_id) for r in leaks.pairs(docs, items).collect()} == {(1, 1), (2, 1), (3, 2)}


def test_last_stage_returns_ids_and_decoded_texts(docs, texts):
    rows = corpus_pipeline.encode(docs.sparkSession, docs, "").collect()
    assert {r.doc_id: r.text for r in rows} == {i: t or "" for i, t in texts}
    assert all(len(r.ids) == r.n_tokens for r in rows)
