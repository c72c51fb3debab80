"""Manage working folders on shared storage and check whether output has been committed."""

import logging
import re
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from varietal.session import setting

log = logging.getLogger(__name__)

_SUCCESS_MARKER = "_SUCCESS"
_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
# Thread-local property holding the parent of all working folders created in `temporary_steps`.
_PARENT_FOLDER_KEY = "varietal.enclosingFolder"

Materializer = Callable[[DataFrame], DataFrame]


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that ``spark.checkpoint.dir`` names, which every executor can reach.

    Only a session on a single machine may leave it unset; it then gets a folder of its own.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors share."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="varietal-"))
    return sc.getCheckpointDir()


def new_work_folder(spark: SparkSession, purpose: str) -> str:
    """Return a unique, unused path under the shared folder."""
    parent_folder = spark.sparkContext.getLocalProperty(_PARENT_FOLDER_KEY)
    return f"{parent_folder or get_shared_folder(spark)}/{purpose}-{uuid.uuid4().hex}"


def resolve_output_folder(
    spark: SparkSession, output_dir: str | None, name: str
) -> str:
    """Log and return a job's output path: ``<output_dir>/<name>``, or else a new working folder."""
    folder = f"{output_dir}/{name}" if output_dir else new_work_folder(spark, name)
    log.info("%s goes to %s", name, folder)
    return folder


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, with scheme and authority, as Spark's readers report it."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def get_folder_size(spark: SparkSession, folder: str) -> int:
    """Return the total size in bytes of all files under a folder."""
    fs, hadoop_path = _get_filesystem_and_path(spark, folder)
    return fs.getContentSummary(hadoop_path).getLength()


def is_committed(spark: SparkSession, folder: str) -> bool:
    """Return whether the folder has the ``_SUCCESS`` marker of a committed Spark write."""
    fs, marker_path = _get_filesystem_and_path(spark, f"{folder}/{_SUCCESS_MARKER}")
    return fs.exists(marker_path)


def is_up_to_date(spark: SparkSession, folder: str, source_folder: str) -> bool:
    """Return whether the folder is committed and no older than its committed source folder."""

    def get_commit_time(path: str) -> int:
        fs, marker_path = _get_filesystem_and_path(spark, f"{path}/{_SUCCESS_MARKER}")
        return fs.getFileStatus(marker_path).getModificationTime()

    return is_committed(spark, folder) and get_commit_time(folder) >= get_commit_time(
        source_folder
    )


def list_committed_subfolders(spark: SparkSession, folder: str) -> list[str]:
    """Return the names of the committed folders directly under ``folder``."""
    fs, glob_path = _get_filesystem_and_path(spark, f"{folder}/*/{_SUCCESS_MARKER}")
    return [
        status.getPath().getParent().getName()
        for status in fs.globStatus(glob_path) or []
    ]


def has_files(spark: SparkSession, pattern: str) -> bool:
    """Return whether any file matches a glob pattern such as 'folder/*.csv'."""
    fs, glob_path = _get_filesystem_and_path(spark, pattern)
    return bool(fs.globStatus(glob_path))


def save_table(df: DataFrame, folder: str, mode: str = "errorifexists") -> DataFrame:
    """Write the DataFrame as Parquet and return a DataFrame that reads it back."""
    df.write.parquet(folder, mode=mode)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def materialize(df: DataFrame, purpose: str) -> DataFrame:
    """Compute the DataFrame once and truncate its lineage, in a way that survives executor loss.

    Writing it out also gives the optimizer accurate size statistics for planning later joins.
    """
    return save_table(df, new_work_folder(df.sparkSession, purpose))


@contextmanager
def scratch_tables(spark: SparkSession, purpose: str) -> Iterator[Materializer]:
    """Yield a function like `materialize` for tables that are only read inside the block.

    The tables are written to a temporary folder that is deleted on exit. Each step's shuffle files
    are cleaned up as soon as its table is written, so executor disks hold one step at a time.
    """
    with _temporary_folder(spark, purpose) as folder, setting(
        spark, _SHUFFLE_CLEANUP_KEY, "true"
    ):
        yield lambda df: save_table(df, f"{folder}/{uuid.uuid4().hex}")


@contextmanager
def temporary_steps(spark: SparkSession) -> Iterator[None]:
    """On exit, delete everything materialized inside the block, including by nested calls."""
    sc = spark.sparkContext
    previous_parent = sc.getLocalProperty(_PARENT_FOLDER_KEY)
    with _temporary_folder(spark, "steps") as steps_folder:
        sc.setLocalProperty(_PARENT_FOLDER_KEY, steps_folder)
        try:
            yield
        finally:
            sc.setLocalProperty(_PARENT_FOLDER_KEY, previous_parent)


def save_result_and_clean_up(
    spark: SparkSession, job: Callable[[], DataFrame], folder: str
) -> DataFrame:
    """Save a job's result, then delete the intermediate tables that it materialized."""
    with temporary_steps(spark):
        return save_table(job(), folder)


@contextmanager
def _temporary_folder(spark: SparkSession, purpose: str) -> Iterator[str]:
    folder = new_work_folder(spark, purpose)
    fs, hadoop_path = _get_filesystem_and_path(spark, folder)
    fs.mkdirs(hadoop_path)
    try:
        yield folder
    finally:
        fs.delete(hadoop_path, True)


def _get_filesystem_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
