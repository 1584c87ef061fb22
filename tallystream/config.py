"""Defaults of the transaction jobs and helpers for the folders they write to.

The defaults of the averaging job: a 5 second
tumbling window, a 6 second bound on out-of-orderness, parts rolled every
3 seconds or at 1024 MiB.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

# Default settings of the averaging job, stated together.
WINDOW_MS = 5_000
DELAY_MS = 6_000
ROLLOVER_SECONDS = 3
INACTIVITY_SECONDS = 10
MAX_PART_BYTES = 1024 * 1024 * 1024
# Text that one task writes, unless the fewest parts are wanted.
TASK_BYTES = 128 * 1024 * 1024

DAY_MS = 86_400_000
HOUR_MS = 3_600_000
WEEK_MS = 7 * DAY_MS

# Largest magnitude of epoch milliseconds that still maps to a timestamp
# (microseconds must fit in a signed 64-bit integer).
MAX_EPOCH_MS = 9_223_372_036_854_775

# File streams never skip a file for its age; Spark would by default skip one that
# is a week older than the newest.
MAX_FILE_AGE = "36500d"

# Hourly output folders are named like 2025-03-20--23.
BUCKET_FORMAT = "yyyy-MM-dd--HH"


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster this must be set to a folder every executor can reach. Only
    a local session with no setting gets a fresh temporary folder, so tests
    and single-machine runs work out of the box.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if root:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(root)
        return root.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a shared folder "
            "(HDFS, S3, ...) so checkpoints and job outputs survive executor loss"
        )
    root = tempfile.mkdtemp(prefix="tallystream-ckpt-")
    sc.setCheckpointDir(root)
    return root


def settle(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and keep it in the shared checkpoint folder.

    The rows pass through a disk cache, because a checkpoint alone computes
    its input twice. Afterwards no lost executor can take them away, and
    partitions and the order of rows in them stay as they are.
    """
    checkpoint_root(df.sparkSession)
    kept = df.persist(StorageLevel.DISK_ONLY)
    out = kept.checkpoint()
    kept.unpersist()
    return out


def work_dir(spark: SparkSession, label: str) -> str:
    """Path of a new, not yet existing folder under the shared checkpoint folder.

    The writer that fills it creates it; a unique name keeps runs apart.
    """
    root = checkpoint_root(spark)
    return f"{root}/tallystream-work/{label}-{uuid.uuid4().hex[:12]}"


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions", "200"))

