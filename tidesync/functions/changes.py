"""Expressions over change rows: change codes and calendar days."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The change codes a merge applies: insert, update, delete.  They are matched
# exactly; 'u', ' U', 'UPDATE' and null are not change codes.
VALID_OPS = ("I", "U", "D")


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def is_valid_op(op: Column | str) -> Column:
    """True when ``op`` is exactly one of the change codes; never null."""
    return F.coalesce(_c(op).isin(*VALID_OPS), F.lit(False))


def op_class(op: Column | str) -> Column:
    """The change code itself when valid, else ``'other'`` (null included)."""
    return F.when(is_valid_op(op), _c(op)).otherwise(F.lit("other"))


def to_day(ts: Column | str) -> Column:
    """Calendar day of a timestamp.

    For zone-less timestamps this is the date as written, whatever the
    session's time zone.
    """
    return _c(ts).cast("date")


_EPOCH_NTZ = "1970-01-01 00:00:00"


def hour_start(ts: Column | str) -> Column:
    """Start of the whole hour holding a zone-less timestamp, still zone-less."""
    epoch = F.lit(_EPOCH_NTZ).cast("timestamp_ntz")
    return F.timestamp_add("HOUR", F.timestamp_diff("HOUR", epoch, _c(ts)), epoch)
