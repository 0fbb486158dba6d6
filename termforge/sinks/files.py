"""Atomic folder writes.

Every output folder is first written under a hidden staging name, then
renamed into place, and gets a marker file last. Where a rename is a copy, as
in object stores, a folder can be there in part; the marker tells a reader
(or a resumed job) that it is whole.  Writing to a path that already
exists fails, as with Spark's default save mode.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession

from termforge.session import create_file, delete_own_path, fresh_work_dir, path_exists, rename_path, staging_path


#: The file that is written last; Spark's readers skip it.
MARKER = "_COMPLETE"


def is_complete(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` was published as a whole."""
    return path_exists(spark, f"{path}/{MARKER}")


def set_aside(spark: SparkSession, path: str) -> str | None:
    """Moves a folder that was left half published to a new name beside it, and
    returns that name; None if there is no such folder. Nothing is removed."""
    if not path_exists(spark, path) or is_complete(spark, path):
        return None
    aside = f"{path.rstrip('/')}.incomplete-{uuid.uuid4().hex}"
    rename_path(spark, path, aside)
    return aside


def publish(df: DataFrame, path: str, write: Callable[[DataFrame, str], None]) -> str:
    """Write ``df`` with ``write(df, folder)`` into staging, then move it to ``path``."""
    spark = df.sparkSession
    if path_exists(spark, path):
        raise FileExistsError(f"output folder exists: {path}")
    staging = staging_path(path)
    try:
        write(df, staging)
        rename_path(spark, staging, path)
        create_file(spark, f"{path}/{MARKER}")
    except BaseException:
        if path_exists(spark, staging):
            delete_own_path(spark, staging)
        raise
    return path


def write_text_lines(df: DataFrame, path: str, order_by: list[Column] | None = None) -> str:
    """Write the ``line`` column as text files, globally ordered by ``order_by``.

    The sort is a range-partitioned shuffle, so part files are in order and
    each holds a contiguous key range.  Callers add tie-breaking columns to
    ``order_by`` so that a key repeated on many rows still splits across
    partitions instead of landing in one task.
    """
    def write(frame: DataFrame, folder: str) -> None:
        if order_by:
            frame = frame.orderBy(*order_by)
        frame.select("line").write.mode("errorifexists").text(folder)

    return publish(df, path, write)


def write_table(df: DataFrame, path: str) -> str:
    """Write ``df`` as a Parquet folder, atomically."""
    return publish(df, path, lambda frame, folder: frame.write.mode("errorifexists").parquet(folder))


def stored(df: DataFrame, label: str) -> DataFrame:
    """``df`` written once to the work folder and read back, for results that go on reading it.

    Its size is then known to the planner, which broadcasts it in joins only if it is small.
    """
    spark = df.sparkSession
    return spark.read.schema(df.schema).parquet(write_table(df, fresh_work_dir(spark, label)))


@contextmanager
def work_table(df: DataFrame, label: str) -> Iterator[DataFrame]:
    """``df`` written once to the work folder and read back, for steps that need it several times.

    The copy is removed at the end of the ``with`` block.
    """
    spark = df.sparkSession
    path = write_table(df, fresh_work_dir(spark, label))
    try:
        yield spark.read.parquet(path)
    finally:
        delete_own_path(spark, path)
