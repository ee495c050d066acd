"""A job's own output folder inside the cluster's shared checkpoint directory.

Every job run gets a fresh folder ``<spark.checkpoint.dir>/sparkwrangle/<job>-<id>``.
Tables, stream checkpoints and lineage cuts of that run live there, so a run never
overwrites or deletes anything it did not create itself. The checkpoint directory
is read from the session; only a local session without one gets a private
temporary folder.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

_local_roots: dict[str, str] = {}  # by application id: temporary folders of local sessions


def shared_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    A local session without the setting gets a fresh temporary folder, which is
    also registered as its RDD checkpoint directory. A cluster session without it
    is an error: executor-local folders would not survive a lost executor.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if root:
        sc = spark.sparkContext
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(root)
        return root
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
    app = spark.sparkContext.applicationId
    if app not in _local_roots:
        _local_roots[app] = tempfile.mkdtemp(prefix="run-")
        spark.sparkContext.setCheckpointDir(_local_roots[app])
    return _local_roots[app]


class Workspace:
    """Output folder of one job run.

    ``run`` names the run, so that a later process can go on with it: upserts then find
    their saved mark and streams their checkpoint. Without it the run is a new one.
    """

    def __init__(self, spark: SparkSession, job: str, run: str | None = None):
        self.spark = spark
        self.job = job
        self.run = run or uuid.uuid4().hex[:12]
        self.path = os.path.join(shared_root(spark), "sparkwrangle", f"{job}-{self.run}")

    def path_of(self, name: str) -> str:
        return os.path.join(self.path, name)

    def write(self, df: DataFrame, name: str, fmt: str = "parquet", **options) -> str:
        """Write ``df`` as table ``name`` of this run, replacing this run's earlier copy."""
        out = self.path_of(name)
        df.write.mode("overwrite").format(fmt).options(**options).save(out)
        return out

    def write_and_read(self, df: DataFrame, name: str) -> DataFrame:
        """Write ``df`` as Parquet and return the written table.

        Reading back cuts the lineage: a lost executor recomputes from the
        written files, not from the raw inputs.
        """
        out = self.write(df, name)
        return self.spark.read.parquet(out)

    def write_split(self, df: DataFrame, name: str, by: str) -> DataFrame:
        """Write ``df`` once, into a folder for each value of ``by``, and return the written table.

        A filter on ``by`` then reads only the folders of its values.
        """
        out = self.path_of(name)
        df.write.mode("overwrite").partitionBy(by).parquet(out)
        return self.spark.read.schema(df.schema).parquet(out)

    def read(self, name: str, fmt: str = "parquet") -> DataFrame:
        return self.spark.read.format(fmt).load(self.path_of(name))
