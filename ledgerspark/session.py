"""Session helpers: a tuned local session for tests and tools, and the shared
work folder that jobs use for checkpoints, staged batches and result tables."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job in this package expects: adaptive execution (runtime
# coalescing and skew-join splitting) and UTC as the session zone so that
# wall-clock conversions of instants are stable.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
}


def local_session(cores: int = 8, shuffle_partitions: int = 8, app: str = "ledgerspark") -> SparkSession:
    """A local session configured like the cluster jobs expect (UI off)."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.driver.memory", "8g")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
    )
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster this setting must name storage every executor can reach.
    Only a local-mode session without the setting gets a fresh folder of
    its own, which is then registered as the checkpoint directory.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        try:
            root = spark.sparkContext.getCheckpointDir()
        except Exception:
            root = None
    if root:
        return root.rstrip("/")
    master = spark.conf.get("spark.master", "")
    if not master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at shared storage before running this job"
        )
    root = tempfile.mkdtemp(prefix="ledgerspark-")
    spark.conf.set("spark.checkpoint.dir", root)
    spark.sparkContext.setCheckpointDir(root)
    return root


def work_dir(spark: SparkSession, job: str) -> str:
    """A new folder name for one run of ``job`` under the checkpoint root; the
    first write creates the folder, on whatever storage holds the root."""
    return f"{checkpoint_root(spark)}/ledgerspark/{job}-{uuid.uuid4().hex[:12]}"


def create_schema(spark: SparkSession, name: str) -> None:
    """Create the catalog schema ``name`` in the shared folder, unless it exists."""
    if not spark.catalog.databaseExists(name):
        spark.sql(f"CREATE SCHEMA IF NOT EXISTS {name} LOCATION '{checkpoint_root(spark)}/{name}'")


def remove_own_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder this process created earlier in the same run (for
    example a staging folder under :func:`work_dir`). Never call it on a
    path that came from an argument, a setting or the data."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    fs.delete(hpath, True)
