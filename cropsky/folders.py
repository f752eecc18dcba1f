"""Hadoop FileSystem helpers that resolve paths the same way as Spark's readers."""

import uuid
from contextlib import closing
from typing import NamedTuple

from py4j.java_gateway import JavaClass, JavaObject
from pyspark.sql import DataFrameWriter, SparkSession

SUCCESS_MARKER = "_SUCCESS"
SUCCESS_MARKER_OPTIONS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": True}


class PathStatus(NamedTuple):
    """Metadata for a file or directory. Directory sizes are computed recursively."""

    is_folder: bool
    size_bytes: int
    modified_millis: int


def list_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the paths matching a glob, fetched as one string to avoid a JVM call per path."""
    fs, glob = _resolve_path(spark, pattern)
    matches = fs.globStatus(glob)
    if not matches:
        return []
    paths = _get_java_class(spark, "org.apache.hadoop.fs.FileUtil").stat2Paths(matches)
    return (
        _get_java_class(spark, "scala.Predef")
        .genericWrapArray(paths)
        .mkString("\0")
        .split("\0")
    )


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.exists(hadoop_path)


def status(spark: SparkSession, path: str) -> PathStatus:
    """Return the type, size and modification time of ``path``."""
    fs, hadoop_path = _resolve_path(spark, path)
    stat = fs.getFileStatus(hadoop_path)
    summary = fs.getContentSummary(hadoop_path)
    return PathStatus(
        stat.isDirectory(), summary.getLength(), stat.getModificationTime()
    )


def create_folder(spark: SparkSession, folder: str) -> str:
    """Create a directory if it does not exist and return its fully qualified URI."""
    fs, hadoop_path = _resolve_path(spark, folder)
    fs.mkdirs(hadoop_path)
    return fs.makeQualified(hadoop_path).toUri().toASCIIString()


def read_text_file(spark: SparkSession, path: str) -> str | None:
    """Return the contents of a small text file, or ``None`` if it does not exist."""
    fs, hadoop_path = _resolve_path(spark, path)
    if not fs.exists(hadoop_path):
        return None
    with closing(fs.open(hadoop_path)) as stream:
        return stream.readAllBytes().decode()


def write_note(spark: SparkSession, path: str, text: str) -> None:
    """Create a small text file atomically by writing a temporary file and renaming it."""
    temp_path = f"{path}.{uuid.uuid4().hex}"
    fs, hadoop_path = _resolve_path(spark, temp_path)
    with closing(fs.create(hadoop_path)) as stream:
        stream.write(text.encode())
    _move(spark, temp_path, path)


def replace_files(spark: SparkSession, writer: DataFrameWriter, folder: str) -> None:
    """Replace the top-level data files in ``folder`` with the output of ``writer``.

    The output goes to a staging directory first, so a failed job leaves the existing files intact.
    The old files are then backed up under ``_replaced``, which readers ignore. The success marker
    is moved out first and in last, so it is absent during the swap.
    """
    version = uuid.uuid4().hex
    staging = TempFolder(spark, folder, "_incoming")
    backup_dir = f"{folder}/_replaced/{version}"
    writer.options(**SUCCESS_MARKER_OPTIONS).save(staging.path)

    def move_files(source: str, pattern: str, target: str) -> None:
        for path in list_paths(spark, f"{source}/{pattern}"):
            create_folder(spark, target)
            _move(spark, path, f"{target}/{path.rpartition('/')[2]}")

    move_files(folder, SUCCESS_MARKER, backup_dir)
    move_files(folder, "part-*", backup_dir)
    move_files(staging.path, "part-*", folder)
    move_files(staging.path, SUCCESS_MARKER, folder)
    staging.remove()


class ManagedFolder:
    """A directory that must not already exist, making it safe for its owner to delete."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path
        self._file_system, self._own_path = _resolve_path(spark, path)
        if self._file_system.exists(self._own_path):
            raise FileExistsError(path)

    def remove(self, subfolder: str = "") -> None:
        """Recursively delete the directory, or only ``subfolder`` (given with a leading slash)."""
        self._file_system.delete(self._own_path.suffix(subfolder), True)


class TempFolder(ManagedFolder):
    """A uniquely named temporary directory under ``parent``."""

    def __init__(self, spark: SparkSession, parent: str, kind: str = "rows"):
        super().__init__(spark, f"{parent}/{kind}-{uuid.uuid4().hex}")


def _move(spark: SparkSession, source: str, target: str) -> None:
    fs, source_path = _resolve_path(spark, source)
    if not fs.rename(source_path, _resolve_path(spark, target)[1]):
        raise OSError(f"cannot move {source} to {target}")


def _resolve_path(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    hadoop_path = _get_java_class(spark, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def _get_java_class(spark: SparkSession, name: str) -> JavaClass:
    """Look up a class in one Py4J call; chained attribute access costs one call per package."""
    return getattr(spark._jvm, name)
