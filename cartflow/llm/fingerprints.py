"""Document fingerprints that keep every shingle hash below a fixed threshold.

The sketch of a text grows with the text, so the share of a short document
that stands in a long one can be estimated, and the sketches of parts merge.
A short text may have no hash below the threshold.  So each run of a few
shingles also keeps its least hash: a text that stands whole in another one
has the same runs there.  Longer texts are compared by the threshold alone.
Everything is built from Spark SQL functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SHINGLE_WORDS = 5
FRACTION = 1 / 8
RUN = 6        # shingles of a ten-word text
ENOUGH = 32    # hashes below the threshold from which they are compared alone


def add_sketch(docs: DataFrame, text: str, name: str, shingle: int = SHINGLE_WORDS,
               fraction: float = FRACTION) -> DataFrame:
    """``docs`` plus ``name``, the sorted kept hashes of the text's word shingles.

    A text of fewer words is one shingle, and only a text without words (or
    null) has an empty sketch.
    """
    hashes = F.transform(F.split(F.lower(F.coalesce(F.col(text), F.lit(""))), r"[\x20\x09-\x0D]+"),
                         lambda w: F.when(w != "", F.xxhash64(w)))
    words = docs.withColumn("__words", F.array_compact(hashes))
    w = F.col("__words")
    last = F.greatest(F.size(w) - shingle, F.lit(0))
    grams = F.transform(F.slice(w, 1, last + 1), lambda x, i: F.xxhash64(x, *[F.get(w, i + k) for k in range(1, shingle)]))
    grams = words.withColumn("__grams", F.when(F.size(w) > 0, grams).otherwise(F.array().cast("array<bigint>")))
    g = F.col("__grams")
    runs = F.transform(F.slice(g, 1, F.greatest(F.size(g) - RUN + 1, F.lit(1))),
                       lambda h, i: F.least(h, *[F.get(g, i + k) for k in range(1, RUN)]))  # nulls don't count
    kept = F.concat(F.filter(g, lambda h: h < _limit(fraction)), runs)
    return grams.withColumn(name, F.sort_array(F.array_distinct(kept))).drop("__words", "__grams")


def _limit(fraction: float) -> int:
    return int(-2**63 + fraction * 2**64)


def as_text(sketch: Column) -> Column:
    """The sketch as 16 hexadecimal digits per hash."""
    return F.lower(F.array_join(F.transform(sketch, lambda h: F.lpad(F.hex(h), 16, "0")), ""))


def containment(a: Column, b: Column, fraction: float = FRACTION) -> Column:
    """The estimated share of the smaller text's shingles that the other holds, 0 to 1."""
    below = [F.filter(x, lambda h: h < _limit(fraction)) for x in (a, b)]

    def share(x: Column, y: Column) -> Column:
        least = F.least(F.size(x), F.size(y))
        return F.when(least > 0, F.size(F.array_intersect(x, y)) / least).otherwise((F.size(x) == F.size(y)).cast("double"))

    return F.when(F.least(*[F.size(x) for x in below]) >= ENOUGH, share(*below)).otherwise(share(a, b))
