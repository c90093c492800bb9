"""Session helpers.

Jobs never build their own session: they take the caller's.  ``local_session``
exists for tests, examples and the command line.  Settings that matter at scale
(AQE, skew-join splitting, UTC session zone) are applied in one place so that a
cluster deployment can reuse them through ``spark-defaults.conf``.
"""

from __future__ import annotations

import tempfile
from functools import lru_cache

from pyspark.sql import SparkSession

SCALE_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # lets the CSV reader decode legacy code pages such as windows-1251
    "spark.sql.legacy.javaCharsets": "true",
}


def local_session(app: str = "ledgerloom", cores: str = "*", partitions: int = 8) -> SparkSession:
    """A local session with the library's settings (tests and command line)."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(partitions))
        .config("spark.driver.memory", "8g")
    )
    for k, v in SCALE_SETTINGS.items():
        builder = builder.config(k, v)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


@lru_cache(maxsize=1)
def _own_root() -> str:
    return tempfile.mkdtemp(prefix="ledgerloom-ckpt-")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster the setting names a shared file system folder and is used as
    is.  Only when it is unset (local runs and tests) one is made for this process.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or _own_root()
    spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def cluster_settings(shuffle_bytes: int, total_cores: int, partition_bytes: int = 256 << 20) -> dict:
    """Settings for a cluster run whose largest shuffle moves about ``shuffle_bytes``.

    Shuffle partitions are sized so each holds about ``partition_bytes`` (and
    at least three per core); adaptive execution coalesces small ones and
    splits skewed ones at run time.  Scans split files at the same size.
    """
    partitions = max(3 * total_cores, -(-shuffle_bytes // partition_bytes))
    mib = f"{partition_bytes >> 20}m"
    return {
        **SCALE_SETTINGS,
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": mib,
        "spark.sql.files.maxPartitionBytes": mib,
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "4",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": f"{2 * (partition_bytes >> 20)}m",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "64m",
    }
