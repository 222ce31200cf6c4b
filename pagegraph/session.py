"""Session settings and shared working folders.

All time keys in this package are UTC, so jobs pin the session time zone to
UTC before they parse or format times.

Intermediate tables (staging folders for partition replacement, streaming
checkpoints, lineage cuts) live under the folder the cluster names in
``spark.checkpoint.dir``, which must be visible to every executor.  Only a
local-mode session without that setting gets a fresh folder of its own.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def use_utc(spark: SparkSession) -> SparkSession:
    """Pin the session time zone to UTC; all stored hours and days are UTC."""
    if spark.conf.get("spark.sql.session.timeZone", None) != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    A local-mode session without the setting gets a new folder, which is also
    registered as its checkpoint folder.  A cluster session without it is an
    error: a folder on the driver's disk is not visible to executors.
    """
    sc = spark.sparkContext
    folder = sc.getConf().get("spark.checkpoint.dir", None)
    if not folder:
        folder = spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        folder = sc.getCheckpointDir()
    if folder:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(folder)
        return folder.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    folder = tempfile.mkdtemp(prefix="pagegraph-")
    sc.setCheckpointDir(folder)
    return folder


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unused path for one intermediate table of this run."""
    return f"{shared_dir(spark)}/pagegraph/{name}-{uuid.uuid4().hex}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Store ``df`` as a table in the shared folder and return it read back.

    Iterative jobs call this between rounds so that plans stay short and a
    lost executor reads the last round again instead of starting over.  Spark
    packs the stored files into read tasks by their size, so small state takes
    few tasks and large state as many as it needs.
    """
    spark = df.sparkSession
    path = scratch_path(spark, "round")
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
