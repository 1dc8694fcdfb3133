"""Connected components of a link table, as repeated joins on the executors."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartflow import config


def _stored(links: DataFrame, folder: str, step: int) -> DataFrame:
    """Write the links; later rounds read the files, so a lost executor costs one round."""
    path = f"{folder}/round-{step}"
    links.write.parquet(path)
    return links.sparkSession.read.parquet(path)


def components(links: DataFrame) -> DataFrame:
    """For links (a, b), the rows (node, component): component is the least node reachable.

    Each round first links every node's larger neighbours to its least
    neighbour, then every node's smaller neighbours and itself likewise.
    Both steps keep components as they are and shrink every one to a star
    in about log(size) rounds.  Only the least neighbour per node is
    aggregated, so a node with very many links is never gathered.
    """
    folder = config.run_folder(links.sparkSession, "components")
    either = F.explode(F.array(F.struct(F.col("a").alias("u"), F.col("b").alias("v")),
                               F.struct(F.col("b").alias("u"), F.col("a").alias("v")))).alias("e")
    links = _stored(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                    .distinct(), folder, 0)
    before, step = None, 0
    while True:
        both = links.select(either).select("e.u", "e.v")
        least = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        large = (both.where("v > u").join(least, "u").select(F.col("v").alias("a"), F.col("m").alias("b")).distinct())
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = (large.join(least, "a").select(F.col("b").alias("x"), "a", "m")
                 .select(F.explode(F.array("x", "a")).alias("a"), F.col("m").alias("b")).where("a <> b").distinct())
        step += 1
        links = _stored(small, folder, step)
        now = links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if now == before:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
        before = now
