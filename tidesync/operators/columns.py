"""Case-insensitive column resolution.

Source tables spell column names in several cases (``cafekey``, ``CafeKey``,
``cafeKey``).  Operators resolve requested names here, so they behave the same
whether or not the session is case sensitive.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame


def resolve(df: DataFrame, name: str) -> str:
    """The stored name of column ``name`` in ``df``, matched ignoring case."""
    matches = [c for c in df.columns if c.lower() == name.lower()]
    if not matches:
        raise ValueError(f"column {name!r} not found among {df.columns}")
    if len(matches) > 1:
        raise ValueError(f"column {name!r} is ambiguous: {matches}")
    return matches[0]


def resolve_all(df: DataFrame, names: Iterable[str]) -> list[str]:
    return [resolve(df, n) for n in names]
