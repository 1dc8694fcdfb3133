"""Boilerplate lines by how often they occur within one site.

A menu, banner or notice stands on a large share of one site's pages, while
a sentence stands on few.  Per site, the pages that contain a line are
divided by all pages of the site, and lines above a ratio are removed.
Exact copies of a page count once.  The page with the least key keeps such a
line, so a story that many near copies repeat isn't lost altogether.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartflow import config

MAX_RATIO = 0.02
MIN_PAGES = 5


def _line_hashes(text: Column) -> Column:
    """A hash per line; null for blank lines."""
    return F.transform(F.split(text, "\n", -1), lambda x: F.when(F.trim(x) != "", F.xxhash64(x)))


def boilerplate(docs: DataFrame, site: str = "source", text: str = "text", key: str = "doc_id",
                max_ratio: float = MAX_RATIO, min_pages: int = MIN_PAGES) -> DataFrame:
    """Per site, the hashes of its boilerplate lines, each with the least key of a page that has it.

    A site has at most (distinct lines per page) / ``max_ratio`` such lines,
    so the array stays small however many pages the site has.
    """
    pages = (docs.where(F.col(site).isNotNull() & F.col(text).isNotNull())
             .select(F.col(site).alias("site"), F.col(key).alias("key"), F.xxhash64(text).alias("page"),
                     F.array_distinct(F.array_compact(_line_hashes(F.col(text)))).alias("lines"))
             .groupBy("site", "page").agg(F.min("key").alias("key"), F.first("lines").alias("lines")))
    totals = pages.groupBy("site").agg(F.count("*").alias("pages"))
    counts = (pages.select("site", "key", F.explode("lines").alias("line"))
              .groupBy("site", "line").agg(F.count("*").alias("n"), F.min("key").alias("keeper")).where(F.col("n") >= min_pages))
    return (counts.join(totals, "site").where(F.col("n") > max_ratio * F.col("pages"))
            .groupBy("site").agg(F.collect_list(F.struct("line", "keeper")).alias("boilerplate")))


def drop_boilerplate(docs: DataFrame, site: str = "source", text: str = "text", key: str = "doc_id",
                     max_ratio: float = MAX_RATIO, min_pages: int = MIN_PAGES) -> DataFrame:
    """``docs`` without boilerplate lines, plus removed_lines, their number per document.

    No document is dropped: one made of boilerplate alone keeps an empty
    text.  Null text stays null, documents without a site and blank lines
    stay as they are, repeated rows are cleaned alike, and a document without
    a key keeps no boilerplate.
    """
    spark = docs.sparkSession
    folder = config.run_folder(spark, "boilerplate")
    # Stored, so that Spark knows its size: it is sent to the documents if small, else large sites are split.
    boilerplate(docs, site, text, key, max_ratio, min_pages).write.parquet(folder)
    found = spark.read.parquet(folder).select(F.col("site").alias("__site"), F.col("boilerplate").alias("__found"))
    columns = [c for c in docs.columns if c != "removed_lines"]
    joined = docs.select(*columns).join(found, F.col(site) == F.col("__site"), "left")
    kept_here = F.transform(F.filter("__found", lambda b: b["keeper"] == F.col(key)), lambda b: b["line"])
    gone = F.array_except(F.array_intersect(_line_hashes(F.col(text)), F.col("__found.line")), kept_here)
    marked = joined.withColumn("__gone", F.when(F.col("__found").isNotNull(), gone)).drop("__site", "__found")
    lines = F.split(F.col(text), "\n", -1)
    stays = F.filter(lines, lambda x: ~F.array_contains("__gone", F.xxhash64(x)))
    cleaned = marked.withColumn("__kept", F.when(F.size("__gone") > 0, stays))
    return cleaned.select(
        *[F.coalesce(F.array_join("__kept", "\n"), F.col(text)).alias(text) if c == text else F.col(c) for c in columns],
        F.when(F.col("__kept").isNotNull(), F.size(lines) - F.size("__kept")).otherwise(0).alias("removed_lines"))
