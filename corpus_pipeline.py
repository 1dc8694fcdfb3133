"""From raw documents to packed training sequences, one stored stage at a time.

Documents in no known language go, boilerplate lines are cut, one document of
each near-duplicate group stays, documents that hold benchmark text go, and
the rest is packed into sequences.  Each stage reads what the stage before it
wrote, so a lost executor never repeats more than one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartflow import config
from cartflow.llm import decontaminate, jobs, language_id, line_dedup, simhash_dedup
from cartflow.sources.tables import table_path


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents near enough to a language that the labelled documents teach."""
    found = language_id.identify(docs, language_id.train(docs))
    return found.where(~F.col("rejected")).select(*docs.columns)


def without_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Every document without its source's boilerplate lines, with its new length."""
    cleaned = line_dedup.drop_boilerplate(docs).select(*docs.columns)
    return cleaned.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def without_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each near-duplicate group."""
    return simhash_dedup.drop_near_duplicates(docs)


def without_benchmark_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no benchmark passage."""
    return decontaminate.drop_contaminated(docs, spark.read.parquet(table_path(sf_dir, "benchmark")))


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents' token pieces, each with its sequence and place."""
    return jobs.pack_documents(docs)


STAGES = [
    ("language identification", known_language),
    ("line dedup", without_boilerplate),
    ("near-duplicate removal", without_near_duplicates),
    ("benchmark decontamination", without_benchmark_text),
    ("sequence packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table and return the packed sequences."""
    config.prepare(spark)
    folder = config.run_folder(spark, "pipeline")
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for step, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{step}")
        docs = spark.read.parquet(f"{folder}/{step}")
    return docs
