"""Fill-in-middle examples: a text's middle moves behind what surrounds it.

A text is a run of units, by default its lines.  One match of the repeated
unit keeps the end of every repetition, which gives the number of units and
both places to cut at.  A hash of the document's id picks the cuts and the
order of the parts, so every run makes the same examples.
"""

from __future__ import annotations

import hashlib
import struct
from collections.abc import Iterable, Iterator
from functools import cache

import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidesync.llm.words import slices

#: A line with its end, or a last line without one.
LINES = r"[^\n]*\n|[^\n]+"
#: What stands before the prefix, the suffix and the middle.
MARKS = ("<P>", "<S>", "<M>")


@cache
def _repeated(unit: str) -> regex.Pattern:
    return regex.compile(f"({unit})*+")


def rearrange(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    unit: str = LINES,
    seed: int = 7,
    percent: int = 100,
    suffix_first: int = 50,
    marks: tuple[str, str, str] = MARKS,
) -> DataFrame:
    """Each document as a training example for filling in its middle.

    ``percent`` of the texts are cut into prefix, middle and suffix at ends of
    units; of these, ``suffix_first`` percent take the form ``spm`` (suffix,
    prefix, middle), the others ``psm``.  The rest stay ``plain``, as do empty
    texts and those that hold one of the ``marks``.  Returns ``doc_id``, ``n``
    (units of the text), ``form``, ``prefix_chars`` and ``middle_chars`` (null
    for plain texts) and ``output``.

    A missing text is empty.  Repeated rows give equal examples, and rows
    without an id are all cut by the same numbers.  A text that ``unit``
    cannot match to its end raises an error.
    """
    pattern, (before_prefix, before_suffix, before_middle) = unit, marks

    def example(key: str, text: str) -> tuple[int, str, int | None, int | None, str]:
        ends = _repeated(pattern).fullmatch(text).ends(1)
        n = len(ends)
        one, other, chance, order = struct.unpack(">4I", hashlib.sha256(f"{seed}:{key}".encode()).digest()[:16])
        if not text or chance % 100 >= percent or any(mark in text for mark in marks):
            return n, "plain", None, None, text
        start, end = (ends[k - 1] if k else 0 for k in sorted((one % (n + 1), other % (n + 1))))
        prefix, middle, suffix = before_prefix + text[:start], before_middle + text[start:end], before_suffix + text[end:]
        if order % 100 < suffix_first:
            return n, "spm", start, end - start, suffix + prefix + middle
        return n, "psm", start, end - start, prefix + suffix + middle

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kinds = [pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.large_string()]
        for part in slices(batches, "text"):
            made = [example(key or "", text or "") for key, text in zip(part["key"].to_pylist(), part["text"].to_pylist())]
            made = [pa.array(values, kind) for values, kind in zip(zip(*made), kinds)]
            made[-1] = made[-1].cast(pa.string())
            yield pa.RecordBatch.from_arrays(
                [part["doc_id"], *made], ["doc_id", "n", "form", "prefix_chars", "middle_chars", "output"]
            )

    rows = docs.select(
        F.col(id_col).alias("doc_id"),
        F.col(id_col).cast("string").alias("key"),
        F.make_valid_utf8(F.col(text_col)).alias("text"),
    )
    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(
        run, f"doc_id {kind}, n long, form string, prefix_chars long, middle_chars long, output string"
    )


def restored(output: Column, form: Column, marks: tuple[str, str, str] = MARKS) -> Column:
    """The text that an example was made from."""
    prefix, suffix, middle = (rf"\Q{mark}\E" for mark in marks)
    return (
        F.when(form == "psm", F.regexp_replace(output, rf"(?s)\A{prefix}(.*?){suffix}(.*?){middle}(.*)\z", "$1$3$2"))
        .when(form == "spm", F.regexp_replace(output, rf"(?s)\A{suffix}(.*?){prefix}(.*?){middle}(.*)\z", "$2$3$1"))
        .otherwise(output)
    )
