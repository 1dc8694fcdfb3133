"""Clustering integer vectors around centroids with a vector-approximation file.

Beside every vector stands its approximation: a few bits per dimension that
name the cell its value lies in.  Per dimension and cell, lookup tables hold
the least and greatest squared distance to each centroid, so the sums over the
dimensions bound a vector's distance to every centroid.  Exact distances are
computed only for the centroids whose bounds overlap, and the result is the
same as with all exact distances.  The means need every vector once a round,
so approximation and vector are stored in one row.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartflow import config
from cartflow.llm import bytetext

CELL_BITS = 6
EDGE_SAMPLE = 4096  # vectors from which the cells' edges are taken
LARGEST = 1 << 27   # so that a squared distance over 64 dimensions fits into 64 bits
_ROWS = 2048


def _blob(rows: np.ndarray) -> pa.Array:
    """One binary value per row of a matrix."""
    rows = np.ascontiguousarray(rows)
    offsets = np.arange(len(rows) + 1, dtype=np.int32) * (rows.shape[1] * rows.itemsize)
    return pa.Array.from_buffers(pa.binary(), len(rows), [None, pa.py_buffer(offsets), pa.py_buffer(rows)])


def _matrix(column: pa.Array, kind: type) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), kind).reshape(len(column), -1)


def approximate(vectors: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """The cell of every component, packed to a few bits each; ``edges`` has one row per dimension."""
    bits = int(edges.shape[1]).bit_length()
    cells = np.stack([np.searchsorted(e, v, "right") for e, v in zip(edges, vectors.T)], axis=1).astype(np.uint8)
    return np.packbits(np.unpackbits(cells[:, :, None], axis=2)[:, :, 8 - bits:].reshape(len(cells), -1), axis=1)


def _unpack(packed: np.ndarray, dimensions: int, bits: int) -> np.ndarray:
    each = np.unpackbits(packed, axis=1, count=dimensions * bits).reshape(len(packed), dimensions, bits)
    return each @ (1 << np.arange(bits - 1, -1, -1))


class DistanceBounds:
    """Lookup tables for one set of centroids."""

    def __init__(self, centroids: np.ndarray, edges: np.ndarray, lowest: np.ndarray, highest: np.ndarray):
        self.centroids, self.bits = centroids, int(edges.shape[1]).bit_length()
        low = np.concatenate([lowest[:, None], edges], axis=1)[:, :, None]
        high = np.concatenate([edges - 1, highest[:, None]], axis=1)[:, :, None]
        at = centroids.T[:, None, :]
        below, above = np.maximum(low - at, 0), np.maximum(at - high, 0)
        self.least = np.maximum(below, above) ** 2               # dimension x cell x centroid
        self.most = np.maximum(np.abs(at - low), np.abs(at - high)) ** 2

    def nearest(self, packed: np.ndarray, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, int]:
        """Centroid and squared distance per vector (ties: the smaller number), and the exact distances taken."""
        cells = _unpack(packed, vectors.shape[1], self.bits)
        least = sum(self.least[d, cells[:, d]] for d in range(vectors.shape[1]))
        most = sum(self.most[d, cells[:, d]] for d in range(vectors.shape[1]))
        row, centroid = np.nonzero(least <= most.min(axis=1, keepdims=True))
        exact = np.full(least.shape, np.iinfo(np.int64).max)
        exact[row, centroid] = ((vectors[row] - self.centroids[centroid]) ** 2).sum(axis=1)
        return exact.argmin(axis=1), exact.min(axis=1), len(row)


def store_vectors(rows: DataFrame, key: str, vector: str, dimensions: int, scale: int, folder: str):
    """Store all whole vectors as integers with their approximations; returns the table and the cells."""
    spark = rows.sparkSession
    x = F.col(vector)
    whole = (F.size(x) == dimensions) & F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) != float("inf")))
    kept = rows.where(x.isNotNull() & whole).select(F.col(key).alias("key"), x.cast("array<double>").alias("x"))

    def integers(column: pa.Array) -> np.ndarray:
        v = np.floor(column.flatten().to_numpy(zero_copy_only=False).reshape(-1, dimensions) * scale)
        if len(v) and np.abs(v).max() > LARGEST:
            raise ValueError(f"a component is beyond +-{LARGEST / scale:.0f}")
        return v.astype(np.int64)

    def ranges(batches):
        for batch in batches:
            if len(batch):
                v = integers(batch.column(0))
                yield pa.RecordBatch.from_arrays([pa.array(np.arange(dimensions)), pa.array(v.min(axis=0)), pa.array(v.max(axis=0)),
                                                  pa.array(np.full(dimensions, len(v)))], ["d", "low", "high", "n"])

    kept = bytetext.bounded_batches(kept)
    limits = kept.select("x").mapInArrow(ranges, "d bigint, low bigint, high bigint, n bigint").groupBy("d").agg(
        F.min("low"), F.max("high"), F.sum("n")).orderBy("d").collect()
    lowest, highest = (np.array([r[i] for r in limits] or [0] * dimensions, np.int64) for i in (1, 2))
    share = int(1e9 * min(1.0, EDGE_SAMPLE / limits[0][3])) if limits else 0
    chosen = kept.where(F.pmod(F.xxhash64("key", "x"), F.lit(10**9)) < share).limit(2 * EDGE_SAMPLE).select("x").toArrow()
    sample = integers(chosen.column(0).combine_chunks()) if len(chosen) else np.zeros((1, dimensions), np.int64)
    edges = np.quantile(sample, np.arange(1, 1 << CELL_BITS) / (1 << CELL_BITS), axis=0, method="lower").T
    edges = np.clip(edges, lowest[:, None], highest[:, None])

    def store(batches):
        for batch in batches:
            v = integers(batch.column(1))
            yield pa.RecordBatch.from_arrays([batch.column(0), _blob(approximate(v, edges)), _blob(v.astype(np.int32))],
                                             ["key", "cells", "vector"])

    kind = rows.schema[key].dataType.simpleString()
    kept.mapInArrow(store, f"key {kind}, cells binary, vector binary").write.parquet(folder)
    return spark.read.parquet(folder), edges, lowest, highest


def cluster(rows: DataFrame, key: str = "vec_id", vector: str = "embedding", k: int = 40, rounds: int = 5,
            dimensions: int = 64, scale: int = 256, seed: str = "2") -> DataFrame:
    """One row (key, cluster, distance, cluster_inertia, inertia, centroid) per whole vector.

    Components are taken as floor(scale * x).  The first centroids are the k
    vectors whose keys hash lowest; a round assigns every vector to its
    nearest centroid (ties: the smaller number) and moves each centroid to the
    floor of its vectors' mean; one without vectors stays.  Vectors that are
    null, of another length or hold a null or non-finite component are left
    out.  Repeated rows count each; a vector without a key is clustered but
    starts no centroid; with fewer than k vectors there are fewer clusters.
    """
    spark = rows.sparkSession
    folder = config.run_folder(spark, "vectors")
    stored, edges, lowest, highest = store_vectors(rows, key, vector, dimensions, scale, f"{folder}/stored")
    start = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("key").cast("string")), 256)
    first = stored.where(F.col("key").isNotNull()).orderBy(start, "vector").limit(k).select("vector").toArrow()
    centroids = _matrix(first.column(0), np.int32).astype(np.int64) if len(first) else np.zeros((0, dimensions), np.int64)

    def nearest(batch: pa.RecordBatch, tables: DistanceBounds):
        for a in range(0, len(batch), _ROWS):
            part = batch.slice(a, _ROWS)
            vectors = _matrix(part.column("vector"), np.int32).astype(np.int64)
            yield part, vectors, *tables.nearest(_matrix(part.column("cells"), np.uint8), vectors)[:2]

    for _ in range(rounds if len(centroids) else 0):
        shared = spark.sparkContext.broadcast(DistanceBounds(centroids, edges, lowest, highest))

        def sums(batches):
            total, count = np.zeros_like(shared.value.centroids), np.zeros(len(shared.value.centroids), np.int64)
            for batch in batches:
                for _, vectors, own, _ in nearest(batch, shared.value):
                    np.add.at(total, own, vectors)
                    count += np.bincount(own, minlength=len(count))
            c, d = np.indices(total.shape).reshape(2, -1)
            yield pa.RecordBatch.from_arrays([pa.array(c), pa.array(d), pa.array(total.ravel()), pa.array(count[c])], ["c", "d", "total", "n"])

        # k x dimensions rows, however many vectors there are.
        moved = stored.select("cells", "vector").mapInArrow(sums, "c bigint, d bigint, total bigint, n bigint").groupBy("c", "d").agg(
            F.sum("total"), F.sum("n")).collect()
        centroids = centroids.copy()
        for c, d, total, n in moved:
            if n:
                centroids[c, d] = total // n
    last = spark.sparkContext.broadcast(DistanceBounds(centroids, edges, lowest, highest))

    def assign(batches):
        for batch in batches:
            for part, _, own, distance in nearest(batch, last.value):
                yield pa.RecordBatch.from_arrays([part.column("key"), pa.array(own.astype(np.int32)), pa.array(distance)],
                                                 ["key", "cluster", "distance"])

    kind = rows.schema[key].dataType.simpleString()
    stored.where(F.lit(len(centroids) > 0)).mapInArrow(assign, f"key {kind}, cluster int, distance bigint").write.parquet(f"{folder}/assigned")
    assigned = spark.read.parquet(f"{folder}/assigned")
    named = spark.createDataFrame([(i, [int(x) for x in c]) for i, c in enumerate(centroids)], "cluster int, centroid array<bigint>")
    per = assigned.groupBy("cluster").agg(F.sum("distance").alias("cluster_inertia")).join(named, "cluster")
    total = per.agg(F.sum("cluster_inertia").alias("inertia"))
    return assigned.join(F.broadcast(per), "cluster").crossJoin(F.broadcast(total)).select(
        F.col("key").alias(key), "cluster", "distance", "cluster_inertia", "inertia", "centroid")


def centroid_digest(centroid: Column) -> Column:
    """SHA-256 of the centroid's components as decimal text, joined by commas."""
    return F.sha2(F.array_join(centroid.cast("array<string>"), ","), 256)
