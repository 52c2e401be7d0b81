"""Personal data in texts, and the terms around it that give it away.

Addresses and numbers are found by their form.  Other terms are judged by what
the corpus says about them: if a word keeps turning up beside one protected
value and rarely elsewhere, reading the word reveals the value.  The measure
is the information that is still missing once the word is read: the value's own
less the pointwise mutual information of word and value.  It depends on the
word's own occurrences alone, so a growing corpus does not shift it.  Terms that
leave few bits of doubt are generalised, and those that leave fewer removed.  How likely the value is beside the word is taken
at the lower end of its confidence interval, so that values with few mentions
are judged too, but by less than what a few coincidences could show.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Callable, Iterable, Iterator
from hashlib import blake2b, sha256
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidesync.llm.words import PUNCTUATION, SPACES, Words, count_words, slices, split_words, string_buffers
from tidesync.session import new_run_dir

#: Kinds of spans in the order in which spans with one start are listed; the
#: last two are terms that reveal a protected value.
KINDS = ("email", "ip", "card", "phone", "general", "remove")
#: Words on either side of a protected value that count as its context.
REACH = 4
#: Standard deviations to the lower end of the confidence interval (95%, one-sided).
SURE = 1.645
#: Bits of doubt about the value that a term leaves at most to be generalised, or removed.
GENERALISE, REMOVE = 2.0, 1.0
#: Numbers of 64 bits that tell which words may be revealing terms.
MARKS = 1 << 18

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_DIGIT = re.compile(r"[0-9]")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_BREAKS = SPACES + PUNCTUATION
_TERM = re.compile("[^" + re.escape(_BREAKS.decode()) + "]+")

Span = tuple[int, int, int]


def find_spans(text: str) -> list[Span]:
    """Start, kind and end of every address and number, in order.

    Kinds are searched apart, each from left to right without overlap.
    Candidates with impossible values (an address part above 255, a wrong
    check digit, too few or too many digits) are dropped.
    """
    spans: list[Span] = []
    done, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in _LOCAL:
            start -= 1
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            done = domain.end()
            spans.append((start, 0, done))
        at = text.find("@", done if domain else at + 1)
    if _DIGIT.search(text):
        for m in _IP.finditer(text):
            if all(len(x.lstrip("0")) <= 3 and int(x[-3:]) <= 255 for x in m[0].split(".")):
                spans.append((m.start(), 1, m.end()))
        for m in _CARD.finditer(text):
            digits = m[0].replace(" ", "").replace("-", "")
            if 14 <= len(digits) <= 19 and _luhn(digits):
                spans.append((m.start(), 2, m.end()))
        for m in _PHONE.finditer(text):
            if 10 <= sum(c.isdigit() for c in m[0]) <= 15:
                spans.append((m.start(), 3, m.end()))
    return sorted(spans)


def _luhn(digits: str) -> bool:
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(doubled) + sum(map(int, digits[-1::-2]))) % 10 == 0


def _number(*parts: str) -> int:
    return int.from_bytes(blake2b("\0".join(parts).encode("utf-8", "replace"), digest_size=8).digest(), "big", signed=True)


def contexts(text: str, spans: list[Span]) -> Iterator[tuple[str, int, int, int, int]]:
    """Terms around each span: the term as written, its start and end, and
    numbers for the protected value and for the words of the context."""
    words = [m.span() for m in _TERM.finditer(text)]
    starts = [a for a, _ in words]
    taken, ends = [a for a, _, _ in spans], [0, *accumulate((b for _, _, b in spans), max)]
    for start, kind, end in spans:
        # Words that only a part of the value belongs to are no terms.
        low, high = bisect_left(starts, start), bisect_left(starts, end)
        while low and words[low - 1][1] > start:
            low -= 1
        near = words[max(0, low - REACH) : low] + words[high : high + REACH]
        near = [(a, b) for a, b in near if ends[bisect_left(taken, b)] <= a]
        value = _number(KINDS[kind], text[start:end].lower())
        context = _number(*(text[a:b].lower() for a, b in near))
        for a, b in near:
            yield text[a:b], a, b, value, context


def _at_least(share: Column, n: Column) -> Column:
    """Lower end of Wilson's interval for a share seen in ``n`` cases."""
    spread = F.sqrt(share * (1 - share) / n + SURE**2 / (4 * n * n))
    return (share + SURE**2 / (2 * n) - SURE * spread) / (1 + SURE**2 / n)


def _hits(words: Words, bits: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Words whose bit is set, and their rows."""
    hit = np.flatnonzero((bits[words.hash & np.uint64(MARKS - 1)] >> (words.hash >> np.uint64(58))) & np.uint64(1))
    return hit, np.searchsorted(words.row, hit, "right") - 1


def revealing_terms(docs: DataFrame, text_col: str = "text") -> tuple[DataFrame, Callable[[Column], Column]]:
    """``text_key`` (MD5 of the text) and ``terms``: all places of terms that
    reveal a protected value, also those far from it or in texts without it.
    With it comes a function that tells which texts can have any.

    Copies of a text, or of the words around a value, count as one case.
    A term's frequency is counted over all texts.  The result is a written
    table, so that Spark knows its size when it plans the join with the texts.
    """
    spark = docs.sparkSession
    texts = docs.select(F.coalesce(F.col(text_col), F.lit("")).alias("text"))

    def near(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text"):
            rows = []
            for text, key in zip(part.column("text").to_pylist(), part.column("text_key").to_pylist()):
                seen = set()
                for term, start, end, value, context in contexts(text, find_spans(text)):
                    # A term between two mentions of a value is beside it once.
                    rows.append((term, start, end, value, context, int((start, value) not in seen), key))
                    seen.add((start, value))
            names = ["term", "start", "end", "value", "context", "fresh", "text_key"]
            types = [pa.string(), *[pa.int64()] * 5, pa.string()]
            columns = [pa.array(c, t) for c, t in zip(list(zip(*rows)) or [[]] * len(names), types)]
            # Hashed as in the counts of all words, where only A to Z change case.
            columns[0] = pa.array(split_words(columns[0], breaks=_BREAKS).hash.view("int64"))
            yield pa.RecordBatch.from_arrays(columns, names)

    folder = new_run_dir(spark, "revealing-terms")
    schema = "term long, start long, end long, value long, context long, fresh long, text_key string"
    keyed = texts.withColumn("text_key", F.md5("text"))
    keyed.mapInArrow(near, schema).write.parquet(f"{folder}/near")
    near_values = spark.read.parquet(f"{folder}/near")
    by_context = near_values.groupBy("term", "value", "context").agg(F.sum("fresh").alias("beside"))
    together = by_context.groupBy("term", "value").agg(F.count("*").alias("together"), F.sum("beside").alias("beside"))
    together.write.parquet(f"{folder}/pairs")
    pairs = spark.read.parquet(f"{folder}/pairs")
    count_words(texts, breaks=_BREAKS).write.parquet(f"{folder}/words")
    words = spark.read.parquet(f"{folder}/words").withColumnRenamed("word", "term")
    # Copies raise both counts of the share, but not the number of cases.
    cases = F.col("often") * F.col("together") / F.greatest("beside", "together")
    likely = _at_least(F.least(F.lit(1.0), F.col("beside") / F.col("often")), cases)
    revealing = pairs.join(words, "term").groupBy("term").agg(F.min(-F.log2(likely)).alias("doubt"))
    revealing = revealing.where(F.col("doubt") <= GENERALISE)
    revealing.write.parquet(f"{folder}/revealing")
    revealing = spark.read.parquet(f"{folder}/revealing")
    # One bit for each term that may be revealing spares the join most words.
    marks = revealing.select(F.col("term").bitwiseAND(MARKS - 1).alias("at"), F.shiftrightunsigned("term", 58).alias("bit"))
    marks = marks.groupBy("at").agg(F.bit_or(F.expr("shiftleft(1L, cast(bit as int))")).alias("bits")).toPandas()
    bits = np.zeros(MARKS, np.int64)
    bits[marks["at"].to_numpy(np.int64)] = marks["bits"]
    shared = spark.sparkContext.broadcast(bits.view(np.uint64))

    def occurrences(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text"):
            words = split_words(part.column("text"), breaks=_BREAKS)
            hit, row = _hits(words, shared.value)
            if len(hit):
                data, offsets = string_buffers(part.column("text"))
                # Places count code points, of which each has one byte that continues none.
                points = np.append(0, np.cumsum((data & 0xC0) != 0x80))
                start, end = (points[x[hit]] - points[offsets[row]] for x in (words.start, words.end))
                columns = [pa.array(words.hash[hit].view(np.int64)), pa.array(start), pa.array(end)]
                keys = part.column("text_key").take(pa.array(row))
                yield pa.RecordBatch.from_arrays([*columns, keys], ["term", "start", "end", "text_key"])

    found = keyed.mapInArrow(occurrences, "term long, start long, end long, text_key string")
    kind = F.when(F.col("doubt") <= REMOVE, KINDS.index("remove")).otherwise(KINDS.index("general"))
    places = found.join(revealing, "term").groupBy("text_key", "start", "end").agg(F.max(kind).alias("kind"))
    places.groupBy("text_key").agg(F.collect_list(F.struct("start", "kind", "end")).alias("terms")).write.parquet(
        f"{folder}/terms"
    )

    @F.arrow_udf("boolean")
    def marked(text: pa.Array) -> pa.Array:
        out = []
        for part in slices([pa.RecordBatch.from_arrays([text], ["text"])], "text"):
            found = np.zeros(part.num_rows, bool)
            found[_hits(split_words(part.column("text"), breaks=_BREAKS), shared.value)[1]] = True
            out.append(found)
        return pa.array(np.concatenate(out) if out else np.empty(0, bool))

    return spark.read.parquet(f"{folder}/terms"), marked


def _with_terms(docs: DataFrame, text_col: str) -> DataFrame:
    """The rows with the places of revealing terms.  Only texts that may have
    some meet the table of places; the others never leave their task."""
    terms, marked = revealing_terms(docs, text_col)
    terms = terms.select(F.col("text_key").alias("__key"), F.col("terms").alias("__terms"))
    text = F.coalesce(F.col(text_col), F.lit(""))
    held = docs.where(marked(text)).withColumn("__key", F.md5(text)).join(terms, "__key", "left").drop("__key")
    return held.unionByName(docs.where(~marked(text)).withColumn("__terms", F.lit(None).cast(terms.schema["__terms"].dataType)))


def _all_spans(text: str | None, terms: list[dict] | None) -> list[Span]:
    """Addresses, numbers, and the revealing terms outside them."""
    spans = find_spans(text or "")
    if not terms:
        return spans
    starts, ends = [a for a, _, _ in spans], [0, *accumulate((b for _, _, b in spans), max)]
    outside = [t for t in terms if ends[bisect_left(starts, t["end"])] <= t["start"]]
    return sorted([*spans, *((t["start"], t["kind"], t["end"]) for t in outside)])


def _listed(spans: Iterable[Span]) -> str:
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for start, kind, end in spans)


def report(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every document's spans, as counts by kind and a list.

    Columns: ``doc_id``, ``n_email``, ``n_ip``, ``n_card``, ``n_phone``,
    ``base_sha256`` (digest of the list of addresses and numbers) and
    ``spans`` (``kind:start:end`` in code points, also of revealing terms).
    Null texts count as empty; repeated rows each keep their own row.
    """

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text"):
            rows = []
            for text, terms in zip(part.column("text").to_pylist(), part.column("__terms").to_pylist()):
                spans = _all_spans(text, terms)
                base = [s for s in spans if s[1] < 4]
                counts = [sum(s[1] == kind for s in base) for kind in range(4)]
                rows.append((*counts, sha256(_listed(base).encode()).hexdigest(), _listed(spans)))
            columns = [pa.array(c, pa.int64() if k < 4 else pa.string()) for k, c in enumerate(zip(*rows))]
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), *columns],
                ["doc_id", "n_email", "n_ip", "n_card", "n_phone", "base_sha256", "spans"],
            )

    kind = docs.schema[id_col].dataType.simpleString()
    chosen = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    return _with_terms(chosen, "text").mapInArrow(
        run,
        f"doc_id {kind}, n_email long, n_ip long, n_card long, n_phone long, base_sha256 string, spans string",
    )


def sanitise(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """The same rows and columns with personal data taken out of the text.

    Addresses, numbers and generalised terms become their kind in brackets,
    such as ``[email]`` or ``[term]``; removed terms vanish.  Overlapping
    spans are replaced as one.  Null texts stay null.
    """
    marks = {KINDS.index("general"): "[term]", KINDS.index("remove"): ""}

    def clean(text: str | None, terms: list[dict] | None) -> str | None:
        out, done = [], 0
        for start, kind, end in _all_spans(text, terms):
            if start >= done:
                out += [text[done:start], marks.get(kind, f"[{KINDS[kind]}]")]
            done = max(done, end)
        return "".join([*out, text[done:]]) if out else text

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, text_col):
            texts = [clean(*x) for x in zip(part.column(text_col).to_pylist(), part.column("__terms").to_pylist())]
            columns = {n: c for n, c in zip(part.schema.names, part.columns) if n != "__terms"}
            columns[text_col] = pa.array(texts, pa.string())
            yield pa.RecordBatch.from_arrays(list(columns.values()), list(columns))

    return _with_terms(docs, text_col).mapInArrow(run, T.StructType(docs.schema.fields))
