"""Session construction and the shared storage folder for written tables."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

_LOCAL_FALLBACK: dict[str, str] = {}


def build_session(master: str | None = None, app_name: str = "tickerflow",
                  shuffle_partitions: int | None = None) -> SparkSession:
    """A session with the settings the jobs assume: UTC clock, AQE and no web UI."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (builder
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
               .config("spark.sql.adaptive.skewJoin.enabled", "true")
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false"))
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def small_text_batches(spark: SparkSession) -> None:
    """Let rows reach Python in batches of at most about 4 MB: long texts add up, and a worker holds several copies of its batch."""
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", "4m")


def storage_root(spark: SparkSession) -> str:
    """The shared folder for written tables, checkpoints and stream state.

    Taken from ``spark.checkpoint.dir`` (or the context's checkpoint directory).  A
    cluster must set it to a shared file system.  Only a local-mode session without the
    setting gets a private temporary folder, which is then also registered as the
    context's checkpoint directory.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir()
    if not root:
        try:
            root = spark.conf.get("spark.checkpoint.dir")
        except Exception:
            root = None
        if not root:
            root = sc.getConf().get("spark.checkpoint.dir", None)
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
        key = sc.applicationId
        root = _LOCAL_FALLBACK.get(key)
        if root is None:
            root = tempfile.mkdtemp(prefix="tickerflow-")
            _LOCAL_FALLBACK[key] = root
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
        root = sc.getCheckpointDir() or root
    return root.rstrip("/")


def fresh_path(spark: SparkSession, name: str) -> str:
    """A new, unused folder under the storage root for one run of one job."""
    return f"{storage_root(spark)}/tickerflow/{name}/{uuid.uuid4().hex}"
