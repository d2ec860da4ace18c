"""Stored tables and models in the cluster's shared folder.

Jobs that "replace the stored table" write Parquet under one root folder.
The root comes from ``spark.checkpoint.dir``, the shared folder the cluster
names for lineage cuts. Only a local session without that setting gets a
fresh temporary folder, as in tests.
"""

from __future__ import annotations

import hashlib
import os
import tempfile

from pyspark.sql import DataFrame, SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    A local-mode session without the setting gets a new temporary folder and
    uses it as its checkpoint folder too. A cluster session without it is an
    error, because a machine-local folder is not visible to executors.
    """
    sc = spark.sparkContext
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get(
        "spark.checkpoint.dir", None
    )
    if configured:
        return configured.rstrip("/")
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="nxguard-"))
    return sc.getCheckpointDir().rstrip("/")


def _hadoop_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def folder_path(spark: SparkSession, path: str) -> str:
    """The folder's absolute path without scheme and host."""
    p, fs = _hadoop_path(spark, path)
    return fs.makeQualified(p).toUri().getPath()


def path_exists(spark: SparkSession, path: str) -> bool:
    p, fs = _hadoop_path(spark, path)
    return bool(fs.exists(p))


def remove_made(spark: SparkSession, path: str) -> None:
    """Remove a folder that the caller itself has written in this run."""
    p, fs = _hadoop_path(spark, path)
    fs.delete(p, True)


def list_dir(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries of a folder, empty when it does not exist."""
    p, fs = _hadoop_path(spark, path)
    if not fs.exists(p):
        return []
    return sorted(st.getPath().getName() for st in fs.listStatus(p))


def written_out(df: DataFrame) -> DataFrame:
    """``df`` computed once into the checkpoint folder and read from there."""
    shared_dir(df.sparkSession)
    return df.checkpoint()


# Version of what stored tables, models and stream checkpoints hold. Raise it by hand when a
# change makes earlier ones unreadable or wrong; other edits keep finding them.
STATE_VERSION = 3


def dataset_tag(data_dir: str) -> str:
    """A short name for a data folder, the same from every working directory and session.

    Only a local path is made absolute; a URI such as ``s3a://...`` is one already.
    """
    place = data_dir if ":/" in data_dir else os.path.abspath(data_dir)
    return hashlib.sha1(place.rstrip("/").encode()).hexdigest()[:12]


class TableStore:
    """Parquet tables and saved models under one root folder.

    ``replace`` overwrites a table whole; ``read`` scans it back. Tables are
    plain Parquet folders, readable by any engine.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    @classmethod
    def for_dataset(cls, spark: SparkSession, data_dir: str) -> "TableStore":
        """A store for jobs over one data folder, inside the shared folder."""
        return cls(spark, f"{shared_dir(spark)}/nxguard/v{STATE_VERSION}/{dataset_tag(data_dir)}")

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def exists(self, name: str) -> bool:
        return path_exists(self.spark, self.path(name))

    def replace(self, df: DataFrame, name: str, partition_by: list[str] | None = None) -> DataFrame:
        """Write ``df`` as table ``name``, replacing it whole, and return the stored rows."""
        writer = df.write.mode("overwrite")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(self.path(name))
        return self.read(name)

    def read(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.path(name))
