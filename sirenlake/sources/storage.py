"""Hadoop file system helpers for directories, small files and the shared work directory."""

import tempfile
import uuid
from bisect import bisect_left
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from sirenlake.session import is_local

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# Matches every entry that a complete or partial batch write leaves in a table's root directory.
TABLE_ENTRIES_GLOB = (
    "{part-*,event_date=*,month=*,_SUCCESS,_temporary,__magic*,_rewrite-*,_minima,"
    ".spark-staging-*,.*.crc}"
)

_SCRATCH_DIRS: ContextVar[list["NewFolder"] | None] = ContextVar(
    "scratch", default=None
)


def get_shared_dir(spark: SparkSession) -> str:
    """Return the directory that is shared by all executors and survives executor loss.

    It must be configured except in local mode, which falls back to a temporary directory.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if not shared_dir:
        if not is_local(spark):
            raise RuntimeError(
                f"set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
            )
        shared_dir = tempfile.mkdtemp(prefix="sirenlake-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def checkpoint_df(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint the DataFrame to the shared directory, truncating its lineage."""
    get_shared_dir(rows.sparkSession)
    return rows.checkpoint()


class NewFolder:
    """A newly created, uniquely named directory. The library never deletes anything else."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        self.path = f"{parent}/{prefix}-{uuid.uuid4().hex}"
        self._system, self._location = _get_fs_and_path(spark, self.path)
        self._system.mkdirs(self._location)

    def remove(self) -> None:
        self._system.delete(self._location, True)

    def remove_on_exit(self) -> None:
        self._system.deleteOnExit(self._location)


def create_work_dir(spark: SparkSession, prefix: str) -> str:
    """Create a shared work directory, deleted when the ``scratch`` block or application exits."""
    work_dir = NewFolder(spark, get_shared_dir(spark), prefix)
    if (scratch_dirs := _SCRATCH_DIRS.get()) is None:
        work_dir.remove_on_exit()
    else:
        scratch_dirs.append(work_dir)
    return work_dir.path


@contextmanager
def scratch() -> Iterator[None]:
    """On exit, delete the work directories and ``stored`` data this thread created in the block."""
    scratch_dirs = []
    token = _SCRATCH_DIRS.set(scratch_dirs)
    try:
        yield
    finally:
        _SCRATCH_DIRS.reset(token)
        for work_dir in scratch_dirs:
            work_dir.remove()


def stored(rows: DataFrame) -> DataFrame:
    """Materialize a large result as Parquet: smaller and faster to read than ``checkpoint_df``."""
    path = f"{create_work_dir(rows.sparkSession, 'stored')}/rows"
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize_with_cleanup(
    spark: SparkSession, build_df: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of ``build_df`` like ``stored``, then delete its intermediate files.

    Shuffle cleanup is enabled so that Spark deletes each query's shuffle files when the query
    ends; otherwise it would retain them until the JVM runs garbage collection.
    """
    path = f"{create_work_dir(spark, 'stored')}/rows"
    previous_setting = spark.conf.get(SHUFFLE_CLEANUP_KEY)
    spark.conf.set(SHUFFLE_CLEANUP_KEY, True)
    try:
        with scratch():
            rows = build_df()
            rows.write.parquet(path)
    finally:
        spark.conf.set(SHUFFLE_CLEANUP_KEY, previous_setting)
    return spark.read.schema(rows.schema).parquet(path)


def get_overwrite_writer(rows: DataFrame, path: str) -> DataFrameWriter:
    """Return an overwrite-mode writer after checking that ``path`` is safe to overwrite.

    Spark deletes everything in the target directory, so a path that contains anything but a batch
    table is rejected, such as a mistyped parent directory or a stream's raw table.
    """
    fs, hadoop_path = _get_fs_and_path(rows.sparkSession, path)
    if fs.exists(hadoop_path):
        table_entries = (
            fs.globStatus(
                _get_fs_and_path(rows.sparkSession, f"{path}/{TABLE_ENTRIES_GLOB}")[1]
            )
            or []
        )
        if len(table_entries) < len(fs.listStatus(hadoop_path)):
            raise FileExistsError(
                f"{path} holds more than a table, so it will not be replaced"
            )
    return rows.write.mode("overwrite")


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def count_sequential_paths(spark: SparkSession, path_fn: Callable[[int], str]) -> int:
    """Count paths numbered consecutively from 0, using exponential search instead of a listing."""
    upper_bound = 1
    while exists(spark, path_fn(upper_bound - 1)):
        upper_bound *= 2
    indices = range(upper_bound - 1)
    return bisect_left(
        indices, True, upper_bound // 2, key=lambda i: not exists(spark, path_fn(i))
    )


def count_input_files(rows: DataFrame) -> int:
    """Count a DataFrame's input files without transferring their names from the JVM."""
    return len(rows._jdf.inputFiles())


def glob_paths(spark: SparkSession, pattern: str) -> Iterator[str]:
    """Return the paths that match a glob pattern."""
    fs, hadoop_path = _get_fs_and_path(spark, pattern)
    return (status.getPath().toString() for status in fs.globStatus(hadoop_path) or [])


def find_dirs_with_marker(spark: SparkSession, pattern: str, marker: str) -> list[str]:
    """Return the directories that match a glob pattern and contain a file named ``marker``."""
    return sorted(
        path.rpartition("/")[0] for path in glob_paths(spark, f"{pattern}/{marker}")
    )


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small UTF-8 file."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def rename(spark: SparkSession, path: str, new_path: str) -> None:
    (fs, source), (_, target) = _get_fs_and_path(spark, path), _get_fs_and_path(
        spark, new_path
    )
    if not (fs.mkdirs(target.getParent()) and fs.rename(source, target)):
        raise OSError(f"could not rename {path} to {new_path}")


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
