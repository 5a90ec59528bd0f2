"""Session settings and the shared working folder.

Jobs that store tables or cut lineage write under the folder the cluster
names in ``spark.checkpoint.dir``; on a cluster that is shared storage every
executor can reach.  Only a local-mode session without that setting gets a
fresh temporary folder, as in tests.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Settings a job session should carry; AQE re-plans joins and splits skewed
# partitions at run time, and rebalances partitioned writes.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the job settings to an existing session."""
    for key, value in RECOMMENDED_CONF.items():
        spark.conf.set(key, value)
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    When the setting is absent and the master is local, a new temporary
    folder is made and registered; on a cluster an absent setting is an
    error, since a machine-local folder would not survive executor loss.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder")
        root = tempfile.mkdtemp(prefix="ledgerline-")
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def work_dir(spark: SparkSession, label: str) -> str:
    """A new, unique folder under the checkpoint root for one job run."""
    return f"{checkpoint_root(spark)}/ledgerline/{label}-{uuid.uuid4().hex[:12]}"


@contextmanager
def staging_folder(spark: SparkSession, label: str, keep: bool = False) -> Iterator[str]:
    """A new folder for what a job stages, removed once its block is done.

    A block that fails leaves the folder, so that its data can be looked at or
    loaded again; so does ``keep``.  Nothing read from the folder may be used
    after the block.
    """
    path = work_dir(spark, label)
    yield path
    if not keep:
        made = spark._jvm.org.apache.hadoop.fs.Path(path)
        made.getFileSystem(spark._jsc.hadoopConfiguration()).delete(made, True)
