"""A SparkSession configured for the warehouse jobs.

On a cluster the session normally comes from the platform; this builder is for
local runs and tests. It pins UTC, enables adaptive execution with skew-join
splitting, and sets a checkpoint folder only when the cluster names none.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from starforge.sources.catalog import CHECKPOINT_CONF

INITIAL_PARTITIONS_CONF = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
# Extract bytes per shuffle partition before adaptive execution joins small partitions.
BYTES_PER_PARTITION = 16 * 1024 * 1024

RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "static",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # Remove checkpoint files once the checkpointed data is no longer referenced.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def get_session(master: str = "local[*]", shuffle_partitions: int = 8, app_name: str = "starforge",
                checkpoint_dir: str | None = None, extra: dict[str, str] | None = None) -> SparkSession:
    builder = SparkSession.builder.master(master).appName(app_name)
    for k, v in {**RECOMMENDED_CONF, "spark.sql.shuffle.partitions": str(shuffle_partitions),
                 **(extra or {})}.items():
        builder = builder.config(k, v)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    configure(spark, checkpoint_dir)
    return spark


def configure(spark: SparkSession, checkpoint_dir: str | None = None) -> SparkSession:
    """Apply the settings the jobs rely on to an existing session."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    if not spark.conf.get(CHECKPOINT_CONF, None) and checkpoint_dir:
        spark.conf.set(CHECKPOINT_CONF, checkpoint_dir)
    root = spark.conf.get(CHECKPOINT_CONF, None)
    if root and spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return spark


def size_shuffles(spark: SparkSession, source_dir: str) -> None:
    """Let shuffles start with partitions in proportion to the extracts, so that a task's memory doesn't grow with them.

    Adaptive execution joins partitions that turn out small. Small extracts keep the session's
    ``spark.sql.shuffle.partitions``, and a higher number set before stays.
    """
    path = spark._jvm.org.apache.hadoop.fs.Path(source_dir)
    size = path.getFileSystem(spark._jsc.hadoopConfiguration()).getContentSummary(path).getLength()
    current = spark.conf.get(INITIAL_PARTITIONS_CONF, None) or spark.conf.get("spark.sql.shuffle.partitions")
    if size // BYTES_PER_PARTITION > int(current):
        spark.conf.set(INITIAL_PARTITIONS_CONF, str(size // BYTES_PER_PARTITION))
