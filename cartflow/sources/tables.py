"""Reading the store's tables from a data folder.

Each table is a Parquet file or folder ``<data_dir>/<name>.parquet`` and is
read with its declared schema, so Parquet column pruning and filter pushdown
apply to every job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cartflow.sources.schemas import TABLES


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One of the store's tables, read with its explicit schema."""
    return spark.read.schema(TABLES[name]).parquet(table_path(data_dir, name))


def _is_folder(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(p) and fs.getFileStatus(p).isDirectory()


# Files per micro-batch: bounds what one batch parses, persists and writes,
# also when a stream starts with a large backlog.
MAX_FILES_PER_TRIGGER = 1000


def stream_table(spark: SparkSession, data_dir: str, name: str,
                 max_files_per_trigger: int | None = MAX_FILES_PER_TRIGGER) -> DataFrame:
    """A table read as a stream: every new file in its folder is new rows.

    A table stored as a single file is streamed from the data folder with a
    file-name filter, so the stream picks up that file and nothing else.
    """
    reader = spark.readStream.schema(TABLES[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    path = table_path(data_dir, name)
    if _is_folder(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(data_dir.rstrip("/"))
