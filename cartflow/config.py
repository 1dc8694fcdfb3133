"""Session settings and the shared work folder that jobs write into."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: dates and times are UTC, JSON objects that
# repeat a key keep the last value, and adaptive execution may re-plan joins
# and split skewed partitions at run time.
SESSION_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.variant.allowDuplicateKeys": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
}


def prepare(spark: SparkSession) -> SparkSession:
    """Apply the settings the jobs depend on to an existing session."""
    for key, value in SESSION_SETTINGS.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
    return spark


def build_session(master: str = "local[*]", app_name: str = "cartflow",
                  shuffle_partitions: int = 8) -> SparkSession:
    """A session for running jobs locally or from spark-submit."""
    builder = (
        SparkSession.builder.appName(app_name)
        .master(master)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    )
    for key, value in SESSION_SETTINGS.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def work_root(spark: SparkSession) -> str:
    """The shared folder for stored tables and streaming checkpoints.

    Taken from ``spark.checkpoint.dir`` (or the context's checkpoint folder).
    On a local master with neither set, a fresh temporary folder is made and
    registered as the checkpoint folder; on a cluster the setting is required,
    because a machine-local folder would not be visible to every executor.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    sc = spark.sparkContext
    if root and not sc.getCheckpointDir():
        # DataFrame.checkpoint() writes under the context's folder; point it at the setting.
        sc.setCheckpointDir(root)
    if not root:
        root = sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir must name a shared folder for stored tables")
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="cartflow-"))
        root = sc.getCheckpointDir()
    return root.rstrip("/")


def run_folder(spark: SparkSession, label: str) -> str:
    """A new, unique folder under the work root for one run of a job."""
    return f"{work_root(spark)}/cartflow/{label}-{uuid.uuid4().hex[:12]}"
