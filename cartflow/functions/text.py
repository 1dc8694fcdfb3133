"""Text helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space as Python's str.strip() sees it: Unicode White_Space plus the
# four information separators U+001C..U+001F.
_EDGE_SPACE = r"(?U)^[\s\x{1c}-\x{1f}]+|[\s\x{1c}-\x{1f}]+$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_space(c) -> Column:
    """Remove white space (spaces, tabs, other Unicode space) at both ends."""
    return F.regexp_replace(_col(c), _EDGE_SPACE, "")


def is_blank(c) -> Column:
    """True for a non-null text that is empty once its edge space is removed."""
    c = _col(c)
    return c.isNotNull() & (F.length(strip_space(c)) == 0)
