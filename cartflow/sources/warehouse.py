"""A folder of Parquet tables: the landed raw tables and the stored marts.

Every table is a sub-folder.  ``replace`` writes a new version of a table and
makes it current only when it is complete, so a failed write leaves the old one;
``append`` adds files; ``overwrite_partitions`` rewrites only the partitions
present in the new rows, which keeps an incremental step from touching the
rest of the table.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession

VERSION = "version-"
READY = "_ready"


class Warehouse:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._made: dict[str, list[str]] = {}  # versions that this object wrote, oldest first

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def current(self, name: str) -> str:
        """The folder of the table's newest complete version, or its own folder."""
        fs, p = self._fs_path(name)
        found = [s.getPath().getName() for s in fs.listStatus(p)] if fs.exists(p) else []
        for version in sorted((v for v in found if v.startswith(VERSION)), reverse=True):
            if self.exists(f"{name}/{version}/{READY}"):
                return f"{name}/{version}"
        return name

    def replace(self, df: DataFrame, name: str, partition_by: list[str] | None = None) -> None:
        """Write a new version; readers of the version before it can finish."""
        version = f"{name}/{VERSION}{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
        writer = df.write
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(self.path(version))
        fs, p = self._fs_path(f"{version}/{READY}")
        fs.create(p).close()
        made = self._made.setdefault(name, [])
        made.append(version)
        while len(made) > 2:
            self.remove(made.pop(0))

    def forget_earlier(self, name: str) -> list[str]:
        """Delete the table's earlier versions that this object wrote.

        Returns the folders of those that other runs left, which their owner
        has to delete.
        """
        made, newest = self._made.get(name, []), self.current(name)
        for version in [v for v in made if v != newest]:
            self.remove(version)
            made.remove(version)
        fs, p = self._fs_path(name)
        found = [s.getPath().getName() for s in fs.listStatus(p)]
        return sorted(self.path(f"{name}/{f}") for f in found if f"{name}/{f}" != newest)

    def append(self, df: DataFrame, name: str, partition_by: list[str] | None = None) -> None:
        writer = df.write.mode("append")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(self.path(self.current(name)))

    def overwrite_partitions(self, df: DataFrame, name: str, partition_by: list[str]) -> None:
        """Overwrite only the partitions present in ``df`` (dynamic overwrite)."""
        (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy(*partition_by).parquet(self.path(self.current(name))))

    def _fs_path(self, name: str):
        """(Hadoop file system, path) of a table folder, on whatever storage holds it."""
        sc = self.spark.sparkContext
        p = sc._jvm.org.apache.hadoop.fs.Path(self.path(name))
        return p.getFileSystem(sc._jsc.hadoopConfiguration()), p

    def remove(self, name: str) -> None:
        """Delete a table folder this job created (for example a landing table)."""
        fs, p = self._fs_path(name)
        if fs.exists(p):
            fs.delete(p, True)

    def exists(self, name: str) -> bool:
        fs, p = self._fs_path(name)
        return fs.exists(p)

    def table(self, name: str, schema=None) -> DataFrame:
        reader = self.spark.read
        if schema is not None:
            reader = reader.schema(schema)
        return reader.parquet(self.path(self.current(name)))
