"""Where jobs keep their working data.

Jobs never use a machine-local temporary folder: scratch tables, stream
checkpoints and lineage cuts go under the shared folder that the cluster
names in ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``; an error when unset."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set: jobs need a shared folder for their working data"
        )
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh, unused location under the shared folder, one per run."""
    return f"{checkpoint_root(spark)}/sales_engine/{name}-{uuid.uuid4().hex}"


def filesystem(spark: SparkSession, path: str):
    """The Hadoop file system holding ``path``, and ``path`` as a Hadoop path."""
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, on any Hadoop-compatible file system."""
    fs, jpath = filesystem(spark, path)
    return bool(fs.exists(jpath))


def has_data_files(spark: SparkSession, path: str) -> bool:
    """Whether a folder holds at least one visible data file (names without a leading _ or .)."""
    fs, jpath = filesystem(spark, path)
    if not fs.exists(jpath):
        return False
    if fs.isFile(jpath):
        return True
    it = fs.listFiles(jpath, True)
    while it.hasNext():
        status = it.next()
        rel = str(status.getPath().toUri().getPath())[len(str(jpath.toUri().getPath())):]
        if not any(part.startswith(("_", ".")) for part in rel.split("/") if part):
            return True
    return False


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty marker file."""
    fs, jpath = filesystem(spark, path)
    fs.create(jpath, True).close()


def remove_file(spark: SparkSession, path: str) -> None:
    """Delete one file that this process created (never a folder)."""
    fs, jpath = filesystem(spark, path)
    if fs.isFile(jpath):
        fs.delete(jpath, False)
