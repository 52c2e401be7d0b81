"""Set similarity, spelling variants and fill-in-middle examples against brute
force and exact round trips.  All texts are made up for the tests."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tidesync.llm import infill, set_join, spelling

ODD = [None, "", " \n ", "one", "one", "ONE", "two words", "\n\n", "a\nb", "ÀÉ 日本語 x\u00a0y 🎉\n", "a" * 5000, "to " * 300]


def documents(spark, texts):
    # Columns with the operators' own names must do no harm.
    rows = [(i, t, "x", 1, 2) for i, t in enumerate(texts)]
    kind = "doc_id long, text string, print string, n int, output int"
    return spark.createDataFrame(rows, kind).repartition(3)


def family(draw: random.Random, members: int, length: int, changes: int) -> list[str]:
    """Copies of one text, each with a few words changed."""
    base = [f"w{draw.randrange(5000)}" for _ in range(length)]
    out = []
    for _ in range(members):
        copy = list(base)
        for _ in range(draw.randint(0, changes)):
            copy[draw.randrange(length)] = f"new{draw.randrange(10**6)}"
        out.append(" ".join(copy))
    return out


def grouped(texts, size, percent):
    def found(text):
        own = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        return {tuple(own[k : k + size]) for k in range(max(1, len(own) - size + 1))} if own else set()

    sets = [found(t) for t in texts]
    least = list(range(len(texts)))

    def root(i):
        while least[i] != i:
            i = least[i]
        return i

    for i, a in enumerate(sets):
        for j in range(i):
            common = len(a & sets[j])
            if a and sets[j] and 100 * common >= percent * (len(a) + len(sets[j]) - common):
                one, other = sorted((root(i), root(j)))
                least[other] = one
    return {i: (len(s), root(i)) for i, s in enumerate(sets)}


@pytest.mark.parametrize(("block", "percent"), [(set_join.BLOCK, 80), (400, 80), (400, 60)])
def test_similar_sets_equal_comparing_all_pairs(spark, block, percent):
    draw = random.Random(3)
    passage = " ".join(f"shared{k}" for k in range(60))
    texts = family(draw, 40, 60, 4) + family(draw, 30, 150, 12) + family(draw, 5, 9, 1)
    texts += [" ".join(f"w{draw.randrange(5000)}" for _ in range(n)) + " " + passage for n in range(1, 60, 3)]
    texts += texts[:3] * 4 + ODD
    draw.shuffle(texts)
    rows = set_join.group(documents(spark, texts), percent=percent, block=block).collect()
    assert len(rows) == len(texts)
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in rows} == grouped(texts, 5, percent)


def test_similar_sets_of_odd_tables(spark):
    assert set_join.group(documents(spark, []).where("false")).count() == 0
    rows = spark.createDataFrame([(None, "a b"), (7, "a b"), (7, "a b"), (9, "A B"), (10, None)], "doc_id long, text string")
    found = sorted(((r.doc_id, r.component_id) for r in set_join.group(rows).collect()), key=str)
    assert found == [(10, 10), (7, 7), (7, 7), (9, 7), (None, None)]


def near(a: str, b: str) -> bool:
    if abs(len(a) - len(b)) > 1 or a == b:
        return False
    start = next((k for k, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))
    return any(a[start + i :] == b[start + j :] for i, j in ((1, 1), (0, 1), (1, 0)))


def test_one_edit_apart_equals_comparing_all_pairs():
    draw = random.Random(4)
    for letters, length in (("ab", 6), ("abcd", 4), ("aé", 9)):
        words = sorted({"".join(draw.choices(letters, k=draw.randint(0, length))) for _ in range(150)})
        found = list(spelling.one_edit_apart(words))
        assert len(found) == len(set(found))
        assert set(found) == {(i, j) for j in range(len(words)) for i in range(j) if near(words[i], words[j])}


@pytest.mark.parametrize("block", [spelling.GROUP, 4])
def test_usual_spellings_equal_comparing_all_words(spark, block):
    draw = random.Random(6)
    texts = []
    for _ in range(60):
        base = "".join(draw.choices("abcé", k=draw.randint(4, 9)))
        at = draw.randrange(len(base))
        texts += [base] * draw.randint(1, 40) + [base[:at] + base[at + 1 :]] * draw.randint(0, 12) + [base.upper()]
        texts += [base[:at] + "x" + base[at + 1 :]] * draw.randint(0, 5)
    texts += ["letters"] * 40 + ["leters"] * 12 + ["leter"] * 4
    draw.shuffle(texts)
    texts = ["1".join(texts[k : k + 9]) for k in range(0, len(texts), 9)] + ODD
    seen = Counter()
    for text in texts:
        seen.update(re.findall("[A-Za-zÀ-ÿ]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")))
    kept = {word: n for word, n in seen.items() if len(word) >= 5 and n >= 3}
    form, counts = {}, {}
    for word, n in kept.items():
        others = sorted((-kept[other], other) for other in kept if near(word, other))
        counts[word] = len(others)
        form[word] = others[0][1] if others and -others[0][0] >= 2 * n else None

    def root(word):
        return root(form[word]) if form[word] else word

    expected = {(w, form[w], root(w), n, counts[w], kept.get(form[w])) for w, n in kept.items()}
    words = spelling.count(documents(spark, texts))
    assert {tuple(r) for r in spelling.group(words, block=block).collect()} == expected
    assert any(form.values()) and any(form[f] for f in form.values() if f)


def test_a_doubled_letter_in_the_middle_counts_as_one_near_word(spark):
    words = spark.createDataFrame([("paddle", 9), ("padle", 3)], "word string, n long")
    assert sorted(tuple(r) for r in spelling.pairs(words).collect()) == [("paddle", "padle"), ("padle", "paddle")]
    assert {r.word: r.n_near for r in spelling.group(words).collect()} == {"paddle": 1, "padle": 1}


def test_spelling_of_an_empty_table_and_long_runs(spark, monkeypatch):
    assert spelling.group(spelling.count(documents(spark, []).where("false"))).count() == 0
    monkeypatch.setattr(spelling, "STRETCH", 7)
    letters = spelling.regex.compile("[a-z]+")
    text = "ab  abcdefghijk lm 1234567 nopqrst uvwxyz"
    assert [w for part in spelling.words_of(text, letters) for w in part] == letters.findall(text)


def test_examples_hold_the_whole_text_and_turn_back(spark):
    draw = random.Random(8)
    texts = ["".join(draw.choice(["a line\n", "\n", "é🎉 ", "<", "P>"]) for _ in range(draw.randint(0, 30))) for _ in range(80)]
    texts += [*ODD, "before <P> after\nmore", "\r\n\u2028\n", "$1 \\1\n" * 5, "line\n" * 50_000]
    made = infill.rearrange(documents(spark, texts))
    rows = made.withColumn("back", infill.restored(F.col("output"), F.col("form"))).collect()
    assert len(rows) == len(texts)
    for row in rows:
        text = texts[row.doc_id] or ""
        units = re.findall(r"[^\n]*\n|[^\n]+", text)
        assert row.back == text and row.n == len(units)
        digest = hashlib.sha256(f"7:{row.doc_id}".encode()).hexdigest()
        h = [int(digest[k : k + 8], 16) for k in range(0, 32, 8)]
        if not text or re.search("<[PSM]>", text):
            assert (row.form, row.prefix_chars, row.middle_chars, row.output) == ("plain", None, None, text)
            continue
        low, high = sorted((h[0] % (len(units) + 1), h[1] % (len(units) + 1)))
        prefix, middle, suffix = ("".join(units[a:b]) for a, b in ((0, low), (low, high), (high, None)))
        assert (row.prefix_chars, row.middle_chars) == (len(prefix), len(middle))
        if h[3] % 100 < 50:
            assert (row.form, row.output) == ("spm", f"<S>{suffix}<P>{prefix}<M>{middle}")
        else:
            assert (row.form, row.output) == ("psm", f"<P>{prefix}<S>{suffix}<M>{middle}")


def test_examples_of_odd_tables_and_settings(spark):
    assert infill.rearrange(documents(spark, []).where("false")).count() == 0
    rows = spark.createDataFrame([(None, "a\nb"), (None, "a\nb"), (1, "a b c")], "key string, body string")
    made = infill.rearrange(rows, "key", "body", unit=r"\S+\s*", percent=0)
    assert sorted((r.n, r.form, r.output) for r in made.collect()) == [(2, "plain", "a\nb")] * 2 + [(3, "plain", "a b c")]
