"""Joins on keys that may be null or hot, without one task holding them all.

A null key never matches, yet a shuffle join still sends every null-key row
to the one task that owns the null hash.  ``left_join`` and ``left_anti``
spread such rows over many tasks.  ``lookup_join`` also spreads a key that
stands on a large share of the rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

NULL_SPREAD = 1024


def _spread_key(df: DataFrame, key: str, row_hash, spread: int):
    """The key, or for a null key a spread value of the key's own type."""
    key_type = df.schema[key].dataType
    return F.coalesce(F.col(key), F.pmod(row_hash, F.lit(spread)).cast(key_type))


def _joined(left: DataFrame, right: DataFrame, key: str, how: str) -> DataFrame:
    """An equi-join that reads each side once; a second key tells null keys apart, so that they are spread."""
    row = F.when(F.col(key).isNull(), F.monotonically_increasing_id()).otherwise(0)
    found = left.withColumn("_row", row).join(right.withColumn("_row", F.lit(0).cast("bigint")), [key, "_row"], how)
    return found.select(*left.columns, *[c for c in right.columns if c != key and how == "left"])


def left_join(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """``left.join(right, key, "left")`` that doesn't gather rows with a null key in one task."""
    return _joined(left, right, key, "left")


def left_anti(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """``left.join(right, key, "left_anti")`` that doesn't gather rows with a null key in one task."""
    return _joined(left, right.select(key), key, "left_anti")


def lookup_join(left: DataFrame, lookup: DataFrame, key: str, salt: int = 16) -> DataFrame:
    """Left join to a lookup with one row per key, salted against hot keys.

    One product or user may account for a large share of cart lines.  When
    the lookup is too large to broadcast, a shuffle join would send all of
    that key's rows to one task, and run-time skew splitting does not apply
    because the lookup is an aggregate whose shuffle the join reuses.  Each
    left row gets a salt from a hash of its columns, and the lookup is
    repeated once per salt value, so a hot key is spread over ``salt``
    tasks at the cost of ``salt`` copies of the (much smaller) lookup.
    Null keys are spread the same way and never match.  A lookup small
    enough to broadcast is still broadcast.
    """
    row_hash = F.xxhash64(*[F.col(c) for c in left.columns])
    keyed = (left.withColumn("_key_is_null", F.col(key).isNull())
             .withColumn("_key", _spread_key(left, key, row_hash, NULL_SPREAD))
             .withColumn("_salt", F.pmod(row_hash, F.lit(salt)).cast("int")))
    copies = (lookup.where(F.col(key).isNotNull())
              .withColumn("_key_is_null", F.lit(False))
              .withColumnRenamed(key, "_key")
              .withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(salt - 1)))))
    joined = keyed.join(copies, ["_key_is_null", "_key", "_salt"], "left")
    return joined.drop("_key_is_null", "_key", "_salt")
