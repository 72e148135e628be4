"""Spark session setup and shared checkpoint and scratch directories."""

import tempfile
import uuid

from pyspark.sql import SparkSession

# Recommended settings for the jobs. None are required for correctness.
RECOMMENDED_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    # Delete checkpoints once no DataFrame references them.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Let each task write its train, val and test partitions without sorting first.
    "spark.sql.maxConcurrentOutputFileWriters": "4",
    # Longer jobs generate more classes than fit in the default 100-entry codegen cache.
    "spark.sql.codegen.cache.maxEntries": "2000",
}


def build_session(app_name: str = "reviewmart") -> SparkSession:
    """Get or create a session for CLI jobs. The master and resources come from ``spark-submit``."""
    return (
        SparkSession.builder.appName(app_name)
        .config(map=RECOMMENDED_SETTINGS)
        .getOrCreate()
    )


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """This application's folder under ``spark.checkpoint.dir``, which every executor can reach.

    Only a local session may fall back on a temporary folder. On a cluster such a folder would
    vanish with its machine, so the missing setting is an error there.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        configured_dir = spark.conf.get("spark.checkpoint.dir", None)
        if not configured_dir and not sc.master.startswith("local"):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="reviewmart-"))
    return sc.getCheckpointDir()


def create_scratch_folder(spark: SparkSession) -> str:
    """Create a scratch directory under the checkpoint directory. It is deleted when the application exits."""
    path = f"{ensure_checkpoint_dir(spark)}/scratch-{uuid.uuid4().hex}"
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    fs = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return path
