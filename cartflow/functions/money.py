"""Money arithmetic as column expressions.

Amounts are doubles holding whole cents.  Two rounding rules are in use:

* the producer rounds like Python's ``round(x, 2)``: half to even on the
  exact binary value, so ``2.675`` (stored as 2.67499999...) becomes 2.67;
* reports round half away from zero, as SQL ``ROUND`` does.

Sums of money are taken in whole cents as 64-bit integers, so a total does
not depend on how rows are split across partitions or in which order they
are added.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def py_round2(c) -> Column:
    """Round to 2 decimals like Python's ``round(x, 2)``.

    ``format_number`` rounds half to even on the exact binary value, which is
    what Python does; non-finite values pass through unchanged.
    """
    c = _col(c)
    formatted = F.call_function("format_number", c, F.lit("0.00")).cast("double")
    return F.when(F.isnan(c) | (F.abs(c) == float("inf")), c).otherwise(formatted)


def sql_round2(c) -> Column:
    """Round to 2 decimals, halves away from zero."""
    c = _col(c)
    return F.round(c * 100) / 100


def cents(c) -> Column:
    """The amount in whole cents (half away from zero); null for null or NaN."""
    return F.round(_col(c) * 100).try_cast("long")


def money_sum(c) -> Column:
    """Exact-cents sum returned as double; null when every value is null."""
    return F.sum(cents(c)) / F.lit(100.0)


def money_avg(c) -> Column:
    """Exact-cents sum divided by the number of non-null values."""
    return F.try_divide(money_sum(c), F.count(cents(c)))
