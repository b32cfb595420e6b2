"""Where jobs store the tables they build.

Tables live under the cluster's shared checkpoint folder
(``spark.checkpoint.dir``), so a lost executor never takes a built table with
it and later stages read a short lineage.  When a local session names no
such folder, as in a test, one is created and registered; a cluster session
must name one.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def workspace_root(spark: SparkSession) -> str:
    """The shared folder named by the session.

    A session on a ``local`` master without one gets a new folder on this
    machine; any other session must name a shared folder, since executors
    elsewhere could not read a local one.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder on shared storage; "
                               "built tables are written there")
        root = tempfile.mkdtemp(prefix="starmart-")
        spark.sparkContext.setCheckpointDir(root)
        spark.conf.set("spark.checkpoint.dir", root)
    return root.rstrip("/")


class Workspace:
    """A folder of named tables for one build, inside the shared root."""

    def __init__(self, spark: SparkSession, path: str | None = None):
        self.spark = spark
        self.path = (path or f"{workspace_root(spark)}/starmart-{uuid.uuid4().hex}").rstrip("/")

    def table_path(self, name: str) -> str:
        return f"{self.path}/{name}"


def materialize(df: DataFrame, name: str = "stage", compression: str = "snappy") -> DataFrame:
    """Write ``df`` once to a new folder in the shared workspace and return a reader over it.

    Unlike ``checkpoint()`` on a plan that is not cached, the plan runs
    once; the reader starts a short lineage that survives lost executors.
    """
    path = f"{workspace_root(df.sparkSession)}/{name}-{uuid.uuid4().hex}"
    df.write.option("compression", compression).parquet(path)
    return df.sparkSession.read.parquet(path)
