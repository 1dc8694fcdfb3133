"""Near-duplicate documents by SimHash, searched with vantage points.

A document's fingerprint has one bit per majority vote over the hashes of its
word shingles.  Documents whose fingerprints differ in few bits are near
copies.  All such pairs are found without comparing everything with
everything:

* The 64 bits are cut into more blocks than bits may differ, so two close
  fingerprints agree wholly on at least one block (or set of blocks).
* Per set of blocks, fingerprints are dealt into shards by their Hamming
  distances to fixed vantage points, measured on those blocks alone.  By the
  triangle inequality those distances differ by at most the distance on the
  blocks, which is zero for the set on which the pair agrees: both are in one shard.
  In effect this looks up equal blocks.
* Within a shard, a vantage-point tree halves the fingerprints by distance
  and looks across a boundary only as far as the allowed bits reach.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartflow import config
from cartflow.llm import bytetext
from cartflow.operators.components import components

SEED = 42
VANTAGE_POINTS = [int(v) for v in np.random.default_rng(11).integers(-2**63, 2**63, 12, dtype=np.int64)]
SHARD_ROWS = 4096
_LEAF = 256


def fingerprint(text: bytes, shingle: int) -> int:
    """The 64-bit SimHash of UTF-8 text; text without words has fingerprint zero."""
    tokens = text.lower().split()  # on bytes, both touch ASCII only
    if not tokens:
        return 0
    joined = b" ".join(tokens)
    ends = np.cumsum(np.fromiter(map(len, tokens), np.int64, len(tokens)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    n = max(1, len(tokens) - shingle + 1)
    lasts = ends[shingle - 1:] if len(tokens) >= shingle else ends[-1:]
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], SEED) for a, b in zip(starts[:n].tolist(), lasts.tolist())], np.uint64)
    votes = np.zeros(64, np.int64)
    for a in range(0, n, 1 << 16):
        part = hashes[a:a + (1 << 16)].view(np.uint8).reshape(-1, 8)
        votes += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(votes * 2 > n, bitorder="little").view(np.uint64)[0])


def fingerprints(docs: DataFrame, text: str = "text", shingle: int = 4) -> DataFrame:
    """``docs`` plus simhash (a signed 64-bit integer); null text counts as empty."""
    def run(batch):
        data, at = bytetext.text_bytes(batch.column(text))
        found = [fingerprint(data[a:b].tobytes(), shingle) for a, b in zip(at[:-1], at[1:])]
        return {"simhash": pa.array(np.array(found, np.uint64).view(np.int64))}

    return bytetext.map_text(docs, "simhash bigint", run)


def _distance(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.bitwise_count(a ^ b)


def close_pairs(x: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions (i, j) of all pairs of ``x`` within ``bits``, by a vantage-point tree."""
    left, right = [], []

    def compare(a: np.ndarray, b: np.ndarray | None) -> None:
        """Pairs within a (b None) or between a and b."""
        other = a if b is None else b
        if not len(a) or not len(other):
            return
        if min(len(a), len(other)) <= _LEAF:
            for s in range(0, len(other), 4096):
                i, j = np.nonzero(_distance(x[a][:, None], x[other[s:s + 4096]][None, :]) <= bits)
                i, j = a[i], other[s + j]
                keep = i < j if b is None else slice(None)
                left.append(i[keep])
                right.append(j[keep])
            return
        vantage = x[a[len(a) // 2]]
        da, db = _distance(x[a], vantage), _distance(x[other], vantage)
        cut = int(np.median(da))
        if (da <= cut).all():
            cut = max(int(da.min()), cut - 1)
        if (da <= cut).all():  # all equally far: halve by position, nothing can be pruned
            h = len(a) // 2
            if b is None:
                compare(a[:h], None), compare(a[h:], None), compare(a[:h], a[h:])
            else:
                compare(a[:h], b), compare(a[h:], b)
        elif b is None:
            compare(a[da <= cut], None)
            compare(a[da > cut], None)
            compare(a[(da <= cut) & (da > cut - bits)], a[(da > cut) & (da <= cut + bits)])
        else:
            compare(a[da <= cut], b[db <= cut + bits])
            compare(a[da > cut], b[db > cut - bits])

    compare(np.arange(len(x)), None)
    return (np.concatenate(left), np.concatenate(right)) if left else (np.zeros(0, np.int64),) * 2


def _forest(i: np.ndarray, j: np.ndarray, n: int) -> np.ndarray:
    """The least position that each of n positions reaches over the pairs."""
    root = np.arange(n)
    while True:
        low = np.minimum(root[i], root[j])
        new = root.copy()
        for at in (i, j, root[i], root[j]):
            np.minimum.at(new, at, low)
        new = new[new]
        if (new == root).all():
            return root
        root = new


def _block_masks(bits: int, agree: int) -> list[int]:
    """Masks of every choice of ``agree`` blocks out of ``bits + agree``, as signed integers."""
    edges = np.linspace(0, 64, bits + agree + 1).astype(int)
    blocks = [sum(1 << k for k in range(a, b)) for a, b in zip(edges[:-1], edges[1:])]
    masks = [sum(c) for c in combinations(blocks, agree)]
    return [m - (1 << 64) if m >> 63 else m for m in masks]


def links(prints: DataFrame, bits: int, shard_rows: int = SHARD_ROWS) -> DataFrame:
    """Links (a, b) that connect the distinct values of ``prints.simhash`` within ``bits``.

    Every pair within ``bits`` is compared; per shard, each value is linked to
    the least one that it reaches there, so a group of many near copies gives
    as many links as it has members.  Shards over ``shard_rows`` are cut into
    chunks, and each pair of chunks is compared in a task of its own.
    """
    n = prints.count()
    # More agreeing blocks make finer shards: about 2**13, 2**21 or 2**27 of them.
    agree = 1 if n < 2**25 else 2 if n < 2**33 else 3
    keys = F.array(*[F.xxhash64(F.lit(k), *[
        F.bit_count(F.col("simhash").bitwiseXOR(F.lit(v)).bitwiseAND(F.lit(mask))) for v in VANTAGE_POINTS])
        for k, mask in enumerate(_block_masks(bits, agree))])
    dealt = prints.select("simhash", F.explode(keys).alias("shard"))
    sizes = dealt.groupBy("shard").agg(F.count("*").alias("n")).where("n > 1")
    chunks = F.ceil(F.col("n") / shard_rows).cast("int")
    # The second key makes Spark shuffle the grouped side again; only then can it split a large shard at run time.
    sizes = sizes.withColumnRenamed("shard", "own")
    same_shard = (F.col("shard") == F.col("own")) & (F.xxhash64("shard") == F.xxhash64("own"))
    pairs = (dealt.join(sizes, same_shard)
             .select("simhash", "shard", F.pmod(F.xxhash64("simhash", F.lit(1)), chunks).cast("int").alias("c"),
                     F.explode(F.sequence(F.lit(0), chunks - 1)).alias("d"))
             .select("simhash", F.xxhash64("shard", F.least("c", "d"), F.greatest("c", "d")).alias("part")))

    def connect(values: np.ndarray, parts: np.ndarray):
        bounds = np.flatnonzero(np.diff(parts)) + 1
        a, b = [], []
        for s, e in zip([0, *bounds.tolist()], [*bounds.tolist(), len(parts)]):
            if e - s > 1:
                x = values[s:e]
                i, j = close_pairs(x.view(np.uint64), bits)
                if len(i):
                    root = _forest(i, j, len(x))
                    moved = np.flatnonzero(root != np.arange(len(x)))
                    a.append(x[moved])
                    b.append(x[root[moved]])
        empty = [np.zeros(0, np.int64)]
        return pa.RecordBatch.from_arrays([pa.array(np.concatenate(a or empty)), pa.array(np.concatenate(b or empty))],
                                          ["a", "b"])

    def each(batches):
        """Batches come sorted by part; the last part of one may go on in the next."""
        values, parts = np.zeros(0, np.int64), np.zeros(0, np.int64)
        for batch in batches:
            values = np.concatenate([values, batch.column(0).to_numpy()])
            parts = np.concatenate([parts, batch.column(1).to_numpy()])
            done = int(np.searchsorted(parts, parts[-1])) if len(parts) else 0
            if done:
                yield connect(values[:done], parts[:done])
                values, parts = values[done:], parts[done:]
        if len(parts):
            yield connect(values, parts)

    return pairs.repartition("part").sortWithinPartitions("part").mapInArrow(each, "a bigint, b bigint").distinct()


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text",
                    shingle: int = 4, bits: int = 4) -> DataFrame:
    """One row (key, simhash, component_id) per document with a key.

    component_id is the least key reachable over fingerprints that differ in
    at most ``bits`` bits.  Null and empty texts have fingerprint zero and
    link like any other; repeated rows share their component; rows with a
    null key are left out, since they can't be named.
    """
    spark = docs.sparkSession
    folder = config.run_folder(spark, "simhash")
    (fingerprints(docs.where(F.col(key).isNotNull()).select(key, text), text, shingle)
     .select(key, "simhash").write.parquet(f"{folder}/prints"))
    stored = spark.read.parquet(f"{folder}/prints")
    groups = stored.groupBy("simhash").agg(F.min(key).alias("least"))
    found = components(links(groups.select("simhash"), bits))
    root = F.coalesce("component", "simhash")
    named = groups.join(found, F.col("simhash") == F.col("node"), "left").select("simhash", "least", root.alias("root"))
    least = named.groupBy("root").agg(F.min("least").alias("component_id"))
    return stored.join(named.join(least, "root").select("simhash", "component_id"), "simhash").select(
        key, "simhash", "component_id")


def drop_near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text",
                         shingle: int = 4, bits: int = 4) -> DataFrame:
    """``docs`` with the least key of each near-duplicate group.

    Rows that share a key are one document and stay or go together; rows with
    a null key stay.
    """
    extra = (near_duplicates(docs, key, text, shingle, bits).where(F.col(key) != F.col("component_id"))
             .select(F.col(key).alias("__extra")).distinct())
    return docs.join(extra, F.col(key) == F.col("__extra"), "left_anti")
