"""The place of products in the network of products bought together."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FOLLOWED = 0.85   # share of its importance that a product passes on to its partners
ROUNDS = 32       # the error shrinks to 0.56 of itself in each
STORED_EVERY = 8


def product_importance(pairs: DataFrame, folder: str, rounds: int = ROUNDS) -> DataFrame:
    """Importance of every product that stands in a pair (product_a, product_b, orders), and its partners.

    A product's importance is a fixed basic share plus what its partners pass
    on, in proportion to the orders they have in common.  The values are found
    by repeated joins.  As links count both ways, each round can also use the
    round before the last (Chebyshev acceleration), which takes a third of the
    rounds of plain repetition.
    """
    spark = pairs.sparkSession
    both = pairs.select(F.explode(F.array(F.struct(F.col("product_a").alias("p"), F.col("product_b").alias("q"), "orders"),
                                          F.struct(F.col("product_b").alias("p"), F.col("product_a").alias("q"), "orders"))).alias("l")).select("l.*")
    weights = both.groupBy("q").agg(F.sum("orders").alias("total"))
    (both.join(weights, "q").select("p", "q", (F.lit(FOLLOWED) * F.col("orders") / F.col("total")).alias("part"))
     # A link to itself hands on what a product was worth, so that a round is one join and one sum.
     .union(weights.select(F.col("q").alias("p"), "q", F.lit(None).cast("double"))).write.parquet(f"{folder}/links"))
    links = spark.read.parquet(f"{folder}/links")
    n = links.where("part IS NULL").count()
    basic = (1 - FOLLOWED) / max(n, 1)
    own = F.col("part").isNull()
    # x is the newest round, y the one before.
    state = links.where(own).select("q", F.lit(1.0 / max(n, 1)).alias("x"), F.lit(0.0).alias("y"))
    weight = 1.0
    for step in range(1, rounds + 1):
        passed = links.join(state, "q").groupBy("p").agg(F.sum(F.col("part") * F.col("x")).alias("passed"), *[
            F.max(F.when(own, F.col(c))).alias(c) for c in ("x", "y")])
        state = passed.select(F.col("p").alias("q"), (F.lit(weight) * (F.col("passed") + basic - F.col("y")) + F.col("y")).alias("x"),
                              F.col("x").alias("y"))
        weight = 1 / (1 - FOLLOWED ** 2 / 2) if step == 1 else 1 / (1 - FOLLOWED ** 2 * weight / 4)
        if step % STORED_EVERY == 0:
            state.write.parquet(f"{folder}/round-{step}")
            state = spark.read.parquet(f"{folder}/round-{step}")
    partners = links.groupBy(F.col("p").alias("product_id")).agg(F.count("part").alias("partners"))
    return partners.join(state, F.col("product_id") == F.col("q")).select("product_id", F.col("x").alias("importance"), "partners")
