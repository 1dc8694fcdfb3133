"""Runnable jobs over the corpus tables: ``job(spark, data_dir) -> DataFrame``.

``data_dir`` holds ``documents``, ``benchmark``, ``labels`` and ``pages`` as
Parquet.  Each job applies one operator to its whole table with production
settings and returns one row per document (or page, or piece).
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartflow import config
from cartflow.llm import (decontaminate, fingerprints, language_id, line_dedup, main_text, packing, pii, ppm, quality,
                          simhash_dedup, tokens, vector_clusters, warc)
from cartflow.sources.tables import table_path


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    config.prepare(spark)
    return spark.read.parquet(table_path(data_dir, name))


def _remainder(n: int) -> Column:
    """A fixed split of the documents: crc32 of the id's text, modulo n."""
    return F.crc32(F.col("doc_id").cast("string")) % n


def tokenizer_file() -> str:
    """The byte-level BPE definition in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def _languages(docs: DataFrame) -> language_id.LanguageModel:
    return language_id.train(docs.where(_remainder(5) != 0))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document; a fifth of the documents is held out from training."""
    docs = _table(spark, data_dir, "documents")
    found = language_id.identify(docs.select("doc_id", "text"), _languages(docs))
    return found.select("doc_id", (_remainder(5) == 0).alias("held_out"), "lang_pred", "score", "rejected")


def documents_without_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the lines that stand on a large share of its source's pages."""
    return line_dedup.drop_boilerplate(_table(spark, data_dir, "documents"))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    found = simhash_dedup.near_duplicates(_table(spark, data_dir, "documents"))
    return found.select("doc_id", F.lpad(F.lower(F.hex("simhash")), 16, "0").alias("fingerprint"), "component_id")


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, how many of its words stand in benchmark passages, and whose."""
    docs = decontaminate.find_matches(_table(spark, data_dir, "documents").select("doc_id", "text"),
                                      _table(spark, data_dir, "benchmark"))
    items = F.array_sort(F.array_distinct(F.col("matches.item_id")))
    hit = decontaminate.hit_words(F.col("matches"))
    return docs.select("doc_id", "n_words", hit.alias("n_hit"), F.size(items).cast("bigint").alias("n_items"),
                       F.sha2(F.array_join(items, ","), 256).alias("items_sha256"),
                       (F.size("matches") > 0).alias("contaminated"), "matches")


def pack_documents(docs: DataFrame) -> DataFrame:
    """Sequences of up to 1,024 tokens, with a checksum in place of the ids."""
    spark = docs.sparkSession
    path = config.run_folder(spark, "pieces")
    (tokens.pieces(docs, tokenizer_file())
     .select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32")).write.parquet(path))
    return packing.pack(spark.read.parquet(path))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents as token pieces, packed into sequences of up to 1,024 tokens."""
    return pack_documents(_table(spark, data_dir, "documents"))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language-model score of every document; a seventh is held out from training."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text").withColumn("held_out", _remainder(7) == 2)
    return ppm.score(docs, ~F.col("held_out"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document; a fifth of the documents is held out from training."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    model = quality.train(docs, _table(spark, data_dir, "labels").where(_remainder(5) != 0))
    return quality.score(docs, model).select("doc_id", (_remainder(5) == 0).alias("held_out"), "score", "predicted")


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint of every document; ``fingerprints.containment`` compares two of them."""
    found = fingerprints.add_sketch(_table(spark, data_dir, "documents").select("doc_id", "text"), "text", "sketch")
    return found.select("doc_id", fingerprints.as_text(F.col("sketch")).alias("fingerprint"))


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, the number of identifiers by kind and the places of all."""
    found = pii.find(_table(spark, data_dir, "documents").select("doc_id", "text"))
    every, plain = F.col("pii"), F.filter("pii", lambda s: ~s["disguised"])
    return found.select("doc_id", *[pii.count(every, kind).alias(f"n_{kind}") for kind in pii.KINDS],
                        F.sha2(pii.listed(plain), 256).alias("base_sha256"), pii.listed(every).alias("spans"))


def page_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC archives and read them back, with digests of what was read."""
    pages = _table(spark, data_dir, "pages")
    warc.register(spark)
    folder = config.run_folder(spark, "archives")
    warc.page_records(pages).write.format("warc").mode("append").save(folder)
    read = spark.read.format("warc").load(folder)
    revisit = F.col("record_type") == "revisit"
    key = pages.schema["page_id"].dataType
    return read.select(
        F.col("record_id").cast(key).alias("page_id"),
        F.when(revisit, F.col("payload_length")).otherwise(F.length("payload")).cast("bigint").alias("payload_bytes"),
        F.when(revisit, F.col("payload_digest")).otherwise(F.sha2("payload", 256)).alias("payload_digest"),
        "record_type", F.col("refers_to").cast(key).alias("refers_to"))


def page_main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The article's text of every page, without menus, notices, adverts and comments."""
    found = main_text.extract(_table(spark, data_dir, "pages").select("page_id", "url", "html"))
    return found.select("page_id", "url", F.col("main_text").alias("text"), F.length("main_text").cast("bigint").alias("n_chars"))


def embedding_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster and distance of every whole embedding, with the spread of its cluster and of all."""
    found = vector_clusters.cluster(_table(spark, data_dir, "embeddings"))
    return found.withColumn("centroid_sha256", vector_clusters.centroid_digest(F.col("centroid"))).drop("centroid")
