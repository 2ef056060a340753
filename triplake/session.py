"""Session helpers: UTC time zone, shared working folders and checkpoints.

Jobs that write intermediate tables or streaming checkpoints put them under
the folder named by ``spark.checkpoint.dir``. On a cluster that setting must
point at shared storage (HDFS, S3, ABFS ...), so every executor and a
restarted driver sees the same files. Only a local session without the
setting gets a private folder made for it.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def build_session(master: str = "local[*]", app_name: str = "triplake",
                  shuffle_partitions: int = 8, extra: dict | None = None) -> SparkSession:
    """Create or fetch a session configured the way the jobs expect.

    Adaptive execution coalesces small shuffle partitions and splits skewed
    ones at run time; the time zone is UTC because trip times are wall-clock
    values and report times are written in UTC.
    """
    builder = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
        .config("spark.checkpoint.compress", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
    )
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    prepare(spark)
    return spark


def prepare(spark: SparkSession) -> SparkSession:
    """Apply the session settings every job relies on.

    Trip timestamps are zone-less wall-clock values and report instants are
    written in UTC; truncation and formatting go through the session zone,
    so the session is pinned to UTC. A JSON object that repeats a key keeps
    the last value, so maps are built with the last-wins key policy.
    """
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set("spark.sql.mapKeyDedupPolicy", "LAST_WIN")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """Return the shared working folder, creating a private one only locally.

    The cluster names its shared folder in ``spark.checkpoint.dir``. When it
    is unset and the session runs in local mode (tests, notebooks), a fresh
    temporary folder is made and registered as the checkpoint folder. A
    cluster session without the setting is an error: a machine-local folder
    would not survive the loss of an executor.
    """
    configured = spark.conf.get(CHECKPOINT_CONF, None)
    if not configured:
        configured = spark.sparkContext.getCheckpointDir()
    if not configured:
        master = spark.sparkContext.master or ""
        if not master.startswith("local"):
            raise RuntimeError(
                f"set {CHECKPOINT_CONF} to a shared folder before running triplake jobs"
            )
        configured = tempfile.mkdtemp(prefix="triplake-")
        spark.conf.set(CHECKPOINT_CONF, configured)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(configured)
    return configured.rstrip("/")


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A fresh, unique folder under the shared working folder for one run."""
    return f"{shared_dir(spark)}/triplake/{label}-{uuid.uuid4().hex[:12]}"


def discard(spark: SparkSession, path: str) -> None:
    """Delete a folder from ``new_run_dir`` that the same run made and no longer needs."""
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    fs.delete(hadoop_path, True)


def cut_lineage(df):
    """Compute ``df`` once and keep it in the shared checkpoint folder.

    Used before a job overwrites a table it has just read, and where a plan
    would otherwise be recomputed (or, with non-deterministic columns such
    as the time of sending, recomputed differently). A lost executor finds
    the data again, unlike a cached or local checkpoint. Spark deletes it once
    nothing refers to it, if the session cleans its checkpoints as one from
    ``build_session`` does.
    """
    shared_dir(df.sparkSession)
    return df.checkpoint()


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, asked of the Hadoop file system behind ``path``.

    Works for any scheme Spark reads (file, hdfs, s3a, abfss ...) and, unlike
    probing with a read, logs no failed query when the answer is no.
    """
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hadoop_path))
