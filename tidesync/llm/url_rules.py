"""Allow and block rules on hosts and path prefixes, matched by digest joins.

Each URL is expanded into the host suffixes and path prefixes that a rule
could name.  Expansions meet the rules in an equi-join on the first digits of
a digest; the whole digest then confirms the match, and of the rules that fit
a URL the longest decides.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
#: Hexadecimal digits of a digest that the join compares first.
SHORT_DIGITS = 8


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host and path of a URL.

    The host runs from after the first ``://`` to the next ``/``, ``?`` or
    ``#``, with A to Z in lower case; the path from there to ``?`` or ``#``.
    Both are empty for null and for text without ``://``.
    """
    pattern = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    url = F.coalesce(url, F.lit(""))
    host = F.translate(F.regexp_extract(url, pattern, 1), UPPER, UPPER.lower())
    return host, F.regexp_extract(url, pattern, 2)


def _labels(host: Column) -> Column:
    return F.length(host) - F.length(F.replace(host, F.lit("."))) + 1


def judge_urls(urls: DataFrame, rules: DataFrame, url_col: str = "url", default: str = "allow") -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` to every row of ``urls``.

    ``rules`` has ``host``, ``path`` and ``verdict``.  A rule fits its host
    and all subdomains when the URL's path starts with the rule's path.  The
    longest rule (host and path together) decides, then the one with the
    longer host, then a blocking one.  Where none fits, ``rule`` is null and
    the verdict is ``default``.  Columns of ``urls`` with those four names are
    replaced; repeated rows each keep their own row; an empty rule table
    leaves every URL at ``default``.
    """
    host, path = url_parts(F.col(url_col))
    # Parts and key are named apart from any column that the input brings.
    kept = [c for c in urls.columns if c.lower() not in ("host", "path", "rule", "verdict")]
    parted = urls.withColumns({"__host": host, "__path": path}).select(
        *[F.col(f"`{c}`") for c in kept], F.col("__host").alias("host"), F.col("__path").alias("path")
    )
    rules = rules.where("host is not null and path is not null and verdict is not null").select(
        F.concat("host", "path").alias("rule"),
        "verdict",
        F.length("host").alias("host_length"),
        _labels(F.col("host")).alias("labels"),
        F.length("path").alias("path_length"),
        F.sha2(F.concat("host", "path"), 256).alias("digest"),
    )
    # One entry for each pair of a label count and a path length in use.
    shapes = rules.select("labels", "path_length").distinct().collect()
    if not shapes:
        return parted.withColumns({"rule": F.lit(None).cast("string"), "verdict": F.lit(default)})
    shape_list = F.array(*[F.struct(F.lit(s[0]).alias("labels"), F.lit(s[1]).alias("path_length")) for s in shapes])
    labels, length = _labels(F.col("host")), F.length("path")
    fitting = F.filter(shape_list, lambda s: (s["labels"] <= labels) & (s["path_length"] <= length))
    expanded = (
        parted.select("host", "path")
        .distinct()
        .select("host", "path", F.explode(fitting).alias("shape"))
        .select(
            "host",
            "path",
            F.expr(
                "sha2(concat(substring_index(host, '.', -shape.labels), substring(path, 1, shape.path_length)), 256)"
            ).alias("digest"),
        )
    )
    def short(df: DataFrame) -> Column:
        return F.substring(df["digest"], 1, SHORT_DIGITS)

    best = (
        expanded.join(rules, (short(expanded) == short(rules)) & (expanded["digest"] == rules["digest"]))
        .groupBy("host", "path")
        .agg(
            F.max(
                F.struct(
                    F.length("rule").alias("length"),
                    "host_length",
                    (F.col("verdict") == "block").alias("blocks"),
                    "rule",
                    "verdict",
                )
            ).alias("best")
        )
    )
    return parted.join(best, ["host", "path"], "left").select(
        *[parted[f"`{c}`"] for c in kept],
        "host",
        "path",
        F.col("best.rule").alias("rule"),
        F.coalesce("best.verdict", F.lit(default)).alias("verdict"),
    )
