"""Session-level helpers: the shared work folder and Hadoop file-system calls.

Jobs that need scratch space (checkpoints, tables written between stages,
streaming checkpoints) take it under the cluster's checkpoint folder, named
by ``spark.checkpoint.dir`` or set with ``SparkContext.setCheckpointDir``.
That folder is shared storage on a cluster, so the data survives the loss
of any executor.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint folder.

    On a cluster it must be named (``spark.checkpoint.dir``) and shared; a
    local session without one gets a new temporary folder, since all its
    tasks run on this machine.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not root and sc.master.startswith("local"):
        import tempfile

        sc.setCheckpointDir(tempfile.mkdtemp(prefix="termforge-checkpoints-"))
        root = sc.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "no checkpoint folder: set spark.checkpoint.dir or call "
            "SparkContext.setCheckpointDir with a shared folder"
        )
    return root.rstrip("/")


def fresh_work_dir(spark: SparkSession, label: str) -> str:
    """A new, not yet existing folder under the checkpoint folder."""
    return f"{checkpoint_root(spark)}/termforge-{label}-{uuid.uuid4().hex}"


def _jvm_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    return jvm.org.apache.hadoop.fs.Path(path)


def _fs(spark: SparkSession, path: str):
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    return _jvm_path(spark, path).getFileSystem(conf)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its file system."""
    return bool(_fs(spark, path).exists(_jvm_path(spark, path)))


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a folder; fails when it is missing."""
    return bool(_fs(spark, path).getFileStatus(_jvm_path(spark, path)).isDirectory())


def rename_path(spark: SparkSession, src: str, dst: str) -> None:
    """Move ``src`` to ``dst``; fails when ``dst`` exists or the move fails."""
    if path_exists(spark, dst):
        raise FileExistsError(dst)
    parent = _jvm_path(spark, dst).getParent()
    fs = _fs(spark, dst)
    if parent is not None and not fs.exists(parent):
        fs.mkdirs(parent)
    if not fs.rename(_jvm_path(spark, src), _jvm_path(spark, dst)):
        raise OSError(f"could not move {src} to {dst}")


def delete_own_path(spark: SparkSession, path: str) -> None:
    """Remove a folder this process created in the same run (staging only)."""
    _fs(spark, path).delete(_jvm_path(spark, path), True)


def create_file(spark: SparkSession, path: str) -> bool:
    """Create an empty file; False if it exists, also when another process was faster."""
    return bool(_fs(spark, path).createNewFile(_jvm_path(spark, path)))


def list_children(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly inside ``path``; empty when it is missing."""
    if not path_exists(spark, path):
        return []
    statuses = _fs(spark, path).listStatus(_jvm_path(spark, path))
    return sorted(str(s.getPath().getName()) for s in statuses)


def staging_path(path: str) -> str:
    """A hidden sibling of ``path``; Spark readers skip names starting with '.'."""
    head, _, tail = path.rstrip("/").rpartition("/")
    return f"{head}/.{tail}.staging-{uuid.uuid4().hex}"


#: Texts take several times their room in the file once they are split into terms.
TASKS_PER_SPLIT = 4


def spread(df: DataFrame, *keys: str) -> DataFrame:
    """Hash-repartition ``df`` by ``keys``, so that every task gets an even share of its rows.

    A row group is read by a single task, however many splits its file has,
    and files are often one row group each. The rows of such a file would all
    be worked on by one task. The splits still tell how large the table is, so
    the number of partitions follows them, and a task's share doesn't grow
    with the table.
    The keys must not be skewed (unique ids or line keys).
    """
    splits = df.rdd.getNumPartitions()
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(max(parallelism, TASKS_PER_SPLIT * splits), *keys)
