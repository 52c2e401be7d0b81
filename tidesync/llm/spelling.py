"""Spelling variants: frequent words that are one letter away from each other.

Words that differ by one edit agree on everything before or after it, so they
share the first or the second half of the longer one.  Words with a half in
common form a group; a group that is too large is divided by halves of what is
left of its words, until single letters are.

Within a group the words' other halves are sorted and read once for each word.
Rows of the edit matrix that belong to a prefix shared with the word before
are kept, and all words below a prefix that is over one edit away are skipped.
"""

from __future__ import annotations

from bisect import bisect_left
from collections import Counter
from collections.abc import Iterable, Iterator
from itertools import groupby

import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidesync.llm.words import HELD, slices
from tidesync.session import new_run_dir

#: Letters of a word: A to Z and those of the Latin-1 range, with its two signs.
LETTERS = "A-Za-zÀ-ÿ"
#: Words of a group that are compared in one go; larger groups are divided.
GROUP = 512
#: Characters of a long text that are searched for words at a time.
STRETCH = 1 << 20

_FAR = 9
_AFTER = "\U0010ffff"


def words_of(text: str, letters: regex.Pattern) -> Iterator[list[str]]:
    """The runs of ``letters`` in a text, by stretches of bounded length."""
    at = 0
    while at < len(text):
        end = at + STRETCH
        if end < len(text) and (cut := letters.match(text, end)):
            end = cut.end()
        yield letters.findall(text, at, end)
        at = end


def count(docs: DataFrame, text_col: str = "text", letters: str = LETTERS, shortest: int = 5, least: int = 3) -> DataFrame:
    """``word`` and ``n``: runs of letters of at least ``shortest`` characters
    that occur ``least`` times in all texts.  A to Z count as a to z."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        runs, held = regex.compile(f"[{letters}]+"), Counter()
        for part in slices(batches, "text"):
            for text in part["text"].cast(pa.binary()):
                # Bytes are lower-cased in the ASCII range only.
                for words in words_of((text.as_py() or b"").lower().decode("utf-8", "replace"), runs):
                    held.update(words)
            if len(held) > HELD:
                yield _counted(held, shortest)
                held.clear()
        yield _counted(held, shortest)

    counted = docs.select(F.col(text_col).alias("text")).mapInArrow(run, "word string, n long")
    return counted.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= least)


def _counted(held: Counter[str], shortest: int) -> pa.RecordBatch:
    kept = [(word, n) for word, n in held.items() if len(word) >= shortest]
    return pa.RecordBatch.from_arrays(
        [pa.array([word for word, _ in kept], pa.string()), pa.array([n for _, n in kept], pa.int64())], ["word", "n"]
    )


def one_edit_apart(words: list[str]) -> Iterator[tuple[int, int]]:
    """Index pairs of distinct sorted strings that differ by one inserted,
    deleted or replaced character; the smaller index comes first."""
    shared = [0] * len(words)
    for k in range(1, len(words)):
        a, b = words[k - 1], words[k]
        while shared[k] < len(a) and shared[k] < len(b) and a[shared[k]] == b[shared[k]]:
            shared[k] += 1
    for k, word in enumerate(words):
        # rows[d]: edits between d characters of the other word and d-1, d and d+1 of this one.
        rows, length = [(_FAR, 0, 1)], len(word)
        other = k + 1
        keep = 0
        while other < len(words):
            text = words[other]
            del rows[keep + 1 :]
            for depth in range(keep, len(text)):
                letter, (low, same, high) = text[depth], rows[-1]
                low = min(low + (depth < 1 or depth > length or word[depth - 1] != letter), same + 1)
                same = min(same + (depth >= length or word[depth] != letter), low + 1, high + 1)
                high = min(high + (depth + 1 >= length or word[depth + 1] != letter), same + 1)
                rows.append((low, same, high))
                if low > 1 and same > 1 and high > 1:
                    break
            else:
                gap = length - len(text)
                if -1 <= gap <= 1 and rows[-1][gap + 1] == 1:
                    yield k, other
                other += 1
                keep = min(shared[other], len(rows) - 1) if other < len(words) else 0
                continue
            # No word that begins like this one can be near.
            dead = len(rows) - 1
            following = bisect_left(words, text[:dead] + _AFTER, other + 1)
            keep = min(shared[other + 1 : following + 1], default=0) if following < len(words) else 0
            keep = min(keep, dead - 1)
            other = following


def pairs(words: DataFrame, group: int = GROUP) -> DataFrame:
    """``word`` and ``near``, both ways, for distinct words one edit apart."""
    spark = words.sparkSession
    folder = new_run_dir(spark, "spelling")
    # A word meets others of its own length and one shorter, and others one longer.
    words = words.select("word", F.explode(F.array(F.length("word"), F.length("word") + 1)).alias("longer"))
    words = words.select("*", F.lit(0).alias("before"), F.lit(0).alias("after"))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            row
            for batch in batches
            for row in zip(*(batch[name].to_pylist() for name in ("longer", "before", "after", "head", "tail", "middle")))
        )
        for (_, _, _, head, tail), members in groupby(rows, lambda row: row[:5]):
            middles = [row[5] for row in members]
            # Whole words may sort otherwise than their middles; one order lets pairs found twice count once.
            found = [sorted((head + middles[a] + tail, head + middles[b] + tail)) for a, b in one_edit_apart(middles)]
            if found:
                one, other = (pa.array(side, pa.string()) for side in zip(*found))
                yield pa.RecordBatch.from_arrays([one, other], ["one", "other"])

    key = ["longer", "before", "after", "head", "tail"]
    found, turn = None, 0
    while found is None or not words.isEmpty():
        half = F.expr("int((longer - before - after) / 2)")
        rest = F.col("longer") - F.col("before") - F.col("after") - half
        ways = F.array(
            F.struct((F.col("before") + half).alias("before"), F.col("after").alias("after")),
            F.struct(F.col("before").alias("before"), (F.col("after") + rest).alias("after")),
        )
        split = words.select("word", "longer", F.explode(ways).alias("way")).select("word", "longer", "way.*")
        split = split.where(F.length("word") >= F.col("before") + F.col("after")).select(
            "*",
            F.expr("substr(word, 1, before)").alias("head"),
            F.expr("right(word, after)").alias("tail"),
            F.expr("substr(word, before + 1, length(word) - before - after)").alias("middle"),
        )
        sizes = split.groupBy(*key).agg(F.count("*").alias("size")).where("size > 1")
        split.join(sizes, key).write.parquet(f"{folder}/groups-{turn}")
        split = spark.read.parquet(f"{folder}/groups-{turn}")
        # With one character left to differ, a group has no more words than there are letters.
        done = (F.col("size") <= group) | (F.col("longer") - F.col("before") - F.col("after") <= 1)
        small = split.where(done).repartition(*key).sortWithinPartitions(*key, "middle")
        near = small.select(*key, "middle").mapInArrow(run, "one string, other string")
        found = near if found is None else found.union(near)
        words = split.where(~done).select("word", "longer", "before", "after")
        turn += 1
    both = F.explode(F.array(F.struct("one", "other"), F.struct(F.col("other").alias("one"), F.col("one").alias("other"))))
    return found.distinct().select(both.alias("pair")).select(F.col("pair.one").alias("word"), F.col("pair.other").alias("near"))


def group(words: DataFrame, ratio: int = 2, block: int = GROUP) -> DataFrame:
    """The usual spelling of every word.

    ``words`` has distinct ``word`` and its count ``n``; rows without either
    are left out.  A word's ``form`` is its most frequent near word (of equal
    ones the first in character order) if that is at least ``ratio`` times as
    frequent, else null, and ``form_n`` its count; ``n_near`` counts near
    words, and ``root`` is where forms lead to, the word itself if it has none.
    """
    spark = words.sparkSession
    folder = new_run_dir(spark, "spelling-roots")
    words.where("word is not null and n is not null").select("word", "n").write.parquet(f"{folder}/words")
    words = spark.read.parquet(f"{folder}/words")
    near = pairs(words.select("word"), block).join(words.select(F.col("word").alias("near"), F.col("n").alias("near_n")), "near")
    best = near.groupBy("word").agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("rank"), "near")).alias("best")
    )
    usual = (F.col("best.rank") * -1) >= F.col("n") * ratio
    words.join(best, "word", "left").select(
        "word",
        "n",
        F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(usual, F.col("best.near")).alias("form"),
        F.when(usual, -F.col("best.rank")).alias("form_n"),
    ).write.parquet(f"{folder}/forms")
    forms = spark.read.parquet(f"{folder}/forms")

    # Every step doubles how far a word has followed its forms; counts grow along the way, so no way is a circle.
    leads, turn = forms.where("form is not null").select("word", F.col("form").alias("root")), 0
    while True:
        onward = leads.select(F.col("word").alias("root"), F.col("root").alias("next"))
        leads.join(onward, "root", "left").select(
            "word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")
        ).write.parquet(f"{folder}/roots-{turn}")
        followed = spark.read.parquet(f"{folder}/roots-{turn}")
        leads, turn = followed.select("word", "root"), turn + 1
        if followed.where("moved").isEmpty():
            break
    return forms.join(leads, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )
