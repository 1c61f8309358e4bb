"""Session settings every job relies on."""

from __future__ import annotations

import tempfile

from pyspark.sql import SparkSession


def prepare(spark: SparkSession) -> SparkSession:
    """Pin the session time zone to UTC and make sure a checkpoint folder is known.

    Jobs compute calendar months, hours and epoch conversions, so the session zone must be UTC whatever
    the caller configured.
    """
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    # Tables with many folders are listed by one task per core, not by one task per folder.
    spark.conf.set("spark.sql.sources.parallelPartitionDiscovery.parallelism", str(spark.sparkContext.defaultParallelism))
    checkpoint_root(spark)
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster the setting must name storage every executor can reach. Only a local session without the
    setting gets a fresh folder of its own.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        current = sc.getCheckpointDir()
        if current:
            root = current.rsplit("/", 1)[0]
        elif sc.master.startswith("local"):
            root = tempfile.mkdtemp(prefix="lakeforge-checkpoints-")
        else:
            raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root
