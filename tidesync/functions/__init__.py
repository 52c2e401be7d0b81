"""Column expressions used by the operators; all run inside the JVM."""

from tidesync.functions.changes import VALID_OPS, is_valid_op, op_class, to_day

__all__ = [
    "VALID_OPS",
    "is_valid_op",
    "op_class",
    "to_day",
]
