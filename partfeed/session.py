"""Session-level helpers: recommended settings and the shared work folder.

The library never creates a session; callers build their own and may start
from :data:`RECOMMENDED_CONF`. Jobs that write intermediate or final tables
put them under the shared folder the cluster names in ``spark.checkpoint.dir``
so every executor can read them back after a loss.
"""

from __future__ import annotations

import hashlib
import time
import uuid

from pyspark.sql import SparkSession

# Settings the feed jobs are tuned for. Adaptive execution re-plans joins and
# partition counts from runtime sizes and splits skewed join partitions.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
    "spark.sql.files.maxPartitionBytes": "128m",
    # Spark lists many folders by a task for each, up to 10,000, and every task sends
    # the driver some 2 KB of figures about itself. Streams list their folder often.
    "spark.sql.sources.parallelPartitionDiscovery.parallelism": "64",
    "spark.sql.session.timeZone": "UTC",
    # Measured lookups are checkpointed; Spark removes them once nothing refers to them.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Skip recording the Python call site of every column function: each
    # record costs several JVM round trips, and the feed rules build hundreds
    # of column expressions per plan on the (serial) driver.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def cluster_conf(
    input_bytes: int,
    *,
    partition_bytes: int = 512 * 1024 * 1024,
    min_partitions: int = 200,
    max_partitions: int = 200_000,
) -> dict[str, str]:
    """Settings for a cluster run over ``input_bytes`` of feed tables.

    Adaptive execution merges shuffle partitions that turn out small but
    cannot split a shuffle that starts with too few, so the initial count is
    sized from the input. The feed pipelines never shuffle fitment-expanded
    wide rows, so their largest shuffle is about the size of the largest input
    table; ``partition_bytes`` of it per partition, within the bounds.
    """
    wanted = int(input_bytes // partition_bytes) + 1
    initial = max(min_partitions, min(max_partitions, wanted))
    return {
        **RECOMMENDED_CONF,
        "spark.sql.shuffle.partitions": str(initial),
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum": str(initial),
    }


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, from the session settings."""
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        raise RuntimeError(
            "spark.checkpoint.dir is not set: partfeed writes its tables to the "
            "shared folder named there"
        )
    return path.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make the context checkpoint into the session's shared folder.

    ``spark.checkpoint.dir`` may have been set on the session after the
    context started; the context then has no checkpoint folder yet and takes
    the session's. An existing context setting is left as it is.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    path = shared_dir(spark)
    sc.setCheckpointDir(path)
    return path


def job_dir(spark: SparkSession, job: str, source: str) -> str:
    """The folder holding one job's runs over one input folder."""
    digest = hashlib.sha256(source.encode("utf-8")).hexdigest()[:12]
    return f"{shared_dir(spark)}/partfeed/{job}/{digest}"


def run_dir(spark: SparkSession, job: str, source: str) -> str:
    """A new folder for one run of a job, named by start time.

    Each run writes a complete output of its own; the newest run folder
    supersedes the earlier ones. Nothing is deleted: retention of old runs is
    left to the storage's own policy.
    """
    stamp = time.strftime("%Y%m%dT%H%M%SZ", time.gmtime())
    return f"{job_dir(spark, job, source)}/run-{stamp}-{uuid.uuid4().hex[:8]}"
