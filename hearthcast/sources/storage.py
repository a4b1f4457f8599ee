"""Helpers for the shared work folder and for small-file I/O on any Hadoop file system."""

import tempfile
import threading
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from urllib.parse import SplitResult, urlsplit
from weakref import WeakKeyDictionary

from pyspark import SparkContext
from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_work_folders: WeakKeyDictionary[SparkContext, str] = WeakKeyDictionary()
_work_folder_lock = threading.Lock()
_scoped_scratch_folder: ContextVar[str | None] = ContextVar(
    "short_lived_scratch", default=None
)


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def _resolve_shared_folder(spark: SparkSession) -> str:
    sc = spark.sparkContext
    folder = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if folder:
        return folder
    if sc.master.split("[")[0] != "local":
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that every executor can reach"
        )
    return tempfile.mkdtemp(prefix="hearthcast-")


def get_work_folder(spark: SparkSession) -> str:
    """Return this application's work folder under the cluster's shared checkpoint folder.

    It is created with a unique name on first use and deleted when the application exits.
    """
    sc = spark.sparkContext
    with _work_folder_lock:
        if sc not in _work_folders:
            shared_folder = _resolve_shared_folder(spark)
            if sc.getCheckpointDir() is None:
                sc.setCheckpointDir(shared_folder)
            folder = f"{shared_folder.rstrip('/')}/hearthcast-{uuid.uuid4().hex}"
            fs, hadoop_path = _get_fs_and_path(spark, folder)
            fs.mkdirs(hadoop_path)
            fs.deleteOnExit(hadoop_path)
            _work_folders[sc] = folder
        return _work_folders[sc]


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path under the work folder."""
    return f"{_scoped_scratch_folder.get() or get_work_folder(spark)}/{prefix}-{uuid.uuid4().hex[:12]}"


@contextmanager
def short_lived_scratch(spark: SparkSession) -> Iterator[None]:
    """Scope scratch paths to a temporary folder that is deleted when the block exits, as long-running streams require."""
    folder = new_scratch_path(spark, "short-lived")
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    fs.mkdirs(hadoop_path)
    token = _scoped_scratch_folder.set(folder)
    try:
        yield
    finally:
        _scoped_scratch_folder.reset(token)
        fs.delete(hadoop_path, True)


def resolve_output_folder(spark: SparkSession, output_dir: str | None) -> str:
    """Return ``output_dir`` if given, otherwise a new scratch path."""
    return output_dir.rstrip("/") if output_dir else new_scratch_path(spark, "output")


def write_table(
    df: DataFrame, path: str, partition_by: tuple[str, ...] = ()
) -> DataFrame:
    """Overwrite the Parquet table at ``path`` and return a DataFrame that reads it back."""
    df.write.mode("overwrite").option("partitionOverwriteMode", "static").parquet(
        path, partitionBy=list(partition_by)
    )
    stored_df = df.sparkSession.read.schema(df.schema).parquet(path)
    return stored_df.select(*df.columns) if partition_by else stored_df


def materialize(df: DataFrame, prefix: str) -> DataFrame:
    """Compute a DataFrame once and truncate its lineage. The result is on shared storage and survives executor loss."""
    return write_table(df, new_scratch_path(df.sparkSession, prefix))


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def make_folder(spark: SparkSession, path: str) -> None:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.mkdirs(hadoop_path)


def as_uri(spark: SparkSession, path: str) -> SplitResult:
    """Return the fully qualified, percent-encoded URI of a path."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return urlsplit(fs.makeQualified(hadoop_path).toUri().toString())


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted paths that match a glob pattern."""
    fs, hadoop_path = _get_fs_and_path(spark, pattern)
    return sorted(
        status.getPath().toString() for status in fs.globStatus(hadoop_path) or []
    )


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write to a hidden temporary file and rename it, so an interruption never leaves a partial file at ``path``."""
    folder, _, name = path.rpartition("/")
    fs, temp_path = _get_fs_and_path(spark, f"{folder}/.{name}.{uuid.uuid4().hex[:8]}")
    if fs.getUri().getScheme() == "file":
        # The local file system would add a checksum file that the rename doesn't move.
        fs = fs.getRawFileSystem()
    stream = fs.create(temp_path, False)
    try:
        stream.write(content)
    finally:
        stream.close()
    hadoop = spark._jvm.org.apache.hadoop.fs
    rename_options = spark.sparkContext._gateway.new_array(hadoop.Options.Rename, 1)
    rename_options[0] = hadoop.Options.Rename.OVERWRITE
    hadoop.FileUtil.rename(fs, temp_path, hadoop.Path(path), rename_options)


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file, such as a model or a marker."""
    write_bytes(spark, path, text.encode())


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small text file."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()
