"""Session construction and the shared working folder.

Jobs that must cut lineage (surrogate keys) or keep tables between steps write
under the folder the cluster names in ``spark.checkpoint.dir``.  That folder is
read from the session; only a local session without one gets a folder of its
own.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"
BATCH_CONF = "spark.sql.parquet.columnarReaderBatchSize"
#: The most rows that a task unpacks at once where whole match files are read.
BATCH_TEXTS = 100


def build_session(master: str | None = "local[*]", app_name: str = "stumpline",
                  shuffle_partitions: int | None = None, extra: dict | None = None) -> SparkSession:
    """A session tuned for these jobs: AQE on, skew-join splitting on, UI off.

    ``master=None`` leaves the master to ``spark-submit``.  The number of
    shuffle partitions stays as the cluster or ``spark-submit`` sets it unless
    ``shuffle_partitions`` is given.
    """
    builder = SparkSession.builder
    if master:
        builder = builder.master(master)
    builder = (
        builder.appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
    )
    if shuffle_partitions is not None:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    shared_root(spark)
    return spark


def shared_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    Uses ``spark.checkpoint.dir`` when the cluster names one.  A local session
    without it gets a private folder on first use; on a cluster that would be
    a folder the executors cannot see, so there it is an error.
    """
    context = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_CONF, None)
    if root:
        if context.getCheckpointDir() is None:
            context.setCheckpointDir(root.rstrip("/") + "/rdd")
        return root.rstrip("/")
    if context.getCheckpointDir() is None:
        if not context.master.startswith("local") or context.master.startswith("local-cluster"):
            raise ValueError(f"set {CHECKPOINT_CONF} to a folder that the driver and all executors share")
        context.setCheckpointDir(tempfile.mkdtemp(prefix="stumpline-"))
    return context.getCheckpointDir().rstrip("/")


def read_in_short_batches(spark: SparkSession) -> None:
    """Let the session's tasks unpack at most :data:`BATCH_TEXTS` stored rows at once.

    Spark unpacks 4,096 by default, which takes hundreds of megabytes in each task
    when every row holds the text of a match.  Spark looks the number up when a
    query starts, so it stays lowered for the session.
    """
    if int(spark.conf.get(BATCH_CONF)) > BATCH_TEXTS:
        spark.conf.set(BATCH_CONF, str(BATCH_TEXTS))


def scratch_folder(spark: SparkSession, purpose: str) -> str:
    """A fresh, unique folder under the shared root for one run of one job."""
    return f"{shared_root(spark)}/stumpline/{purpose}-{uuid.uuid4().hex[:12]}"
