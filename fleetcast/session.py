"""Session settings and the shared storage location of stored tables and models."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings the jobs rely on: zone-less times stay zone-less, adaptive execution
# re-plans joins and coalesces small shuffle partitions, skewed joins are split.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}

# Planner settings the jobs apply to any session: joins on (machine, time)
# reuse a partitioning by machine alone, so the per-machine windows, bucket
# aggregates and the joins between them share one shuffle per input.
#
# A shuffle starts with many small partitions, which adaptive execution merges up to
# the advisory size. So the number of tasks follows the rows, and a task sorts and
# aggregates as many rows of a large fleet as of a small one.
# Up to 200 partitions (spark.shuffle.sort.bypassMergeThreshold) a task writes its rows straight
# to them. With more it holds them all for sorting, and flags compress so well that one
# task can read many millions.
# Rows kept in memory are merged likewise. Else every later step over them runs a task for each
# of the first small partitions.
PLANNER_CONF = {
    "spark.sql.requireAllClusterKeysForCoPartition": "false",
    "spark.sql.adaptive.coalescePartitions.initialPartitionNum": "200",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4m",
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the planner settings the feature jobs are designed for."""
    for k, v in PLANNER_CONF.items():
        spark.conf.set(k, v)
    return spark


def build_session(master: str | None = None, shuffle_partitions: int | None = None, app: str = "fleetcast",
                  driver_memory: str | None = None) -> SparkSession:
    """A session with the recommended settings. What is not given here stays as
    the cluster or ``spark-submit`` sets it."""
    builder = (
        SparkSession.builder.appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
    )
    given = {"spark.master": master, "spark.sql.shuffle.partitions": shuffle_partitions, "spark.driver.memory": driver_memory}
    builder = builder.config(map={k: str(v) for k, v in given.items() if v is not None})
    for k, v in {**RECOMMENDED_CONF, **PLANNER_CONF}.items():
        builder = builder.config(k, v)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints and written tables.

    Read from ``spark.checkpoint.dir`` or the context's checkpoint folder. On a
    cluster one of them must be set, as every machine has to reach it; a session
    without either (a local trial) gets a new temporary folder.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="fleetcast-"))
        root = spark.sparkContext.getCheckpointDir()
    return root.rstrip("/")


def store_root(spark: SparkSession) -> str:
    """Folder holding the stored feature tables, quarantine tables and models."""
    custom = spark.conf.get("fleetcast.store.dir", None)
    return custom.rstrip("/") if custom else f"{checkpoint_root(spark)}/fleetcast-store"


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept in the shared folder, so a lost executor does not
    repeat the work: Spark's reliable checkpoint when the context has a checkpoint
    folder, else a table written below the store folder and read back."""
    spark = df.sparkSession
    if spark.sparkContext.getCheckpointDir():
        return df.checkpoint(eager=True)
    path = f"{store_root(spark)}/checkpoints/{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.parquet(path)
