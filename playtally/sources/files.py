"""File utilities built on the Hadoop FileSystem API, so they support any path Spark can read."""

import secrets
import uuid

from pyspark.sql import DataFrameWriter, SparkSession

# Table data files written by this application.
_written_paths: set[str] = set()


def join_path(folder: str, *names: str) -> str:
    """Join path segments onto a directory path or URI."""
    return "/".join([str(folder).rstrip("/"), *names])


def _open(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme."""
    fs, hadoop_path = _open(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at the path."""
    fs, hadoop_path = _open(spark, path)
    return fs.exists(hadoop_path)


def is_directory(spark: SparkSession, path: str) -> bool:
    """Return whether the path is an existing directory."""
    fs, hadoop_path = _open(spark, path)
    return fs.exists(hadoop_path) and fs.getFileStatus(hadoop_path).isDirectory()


def list_directory(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of a directory's children, or an empty list if it doesn't exist."""
    fs, hadoop_path = _open(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def find_first_data_file(spark: SparkSession, folder: str) -> str | None:
    """Return the first data file in an existing directory, if any, without a full listing."""
    fs, hadoop_path = _open(spark, folder)
    statuses = fs.listStatusIterator(hadoop_path)
    while statuses.hasNext():
        name = statuses.next().getPath().getName()
        if not name.startswith(("_", ".")):
            return join_path(folder, name)
    return None


def list_data_files(spark: SparkSession, folder: str) -> list[str]:
    """Return the fully qualified paths of the data files directly inside a directory."""
    parent = qualify_path(spark, folder)
    return [
        join_path(parent, name)
        for name in list_directory(spark, folder)
        if name[0] not in "_."
    ]


def get_modification_time(spark: SparkSession, path: str) -> float:
    """Return a file's modification time in seconds since the epoch."""
    fs, hadoop_path = _open(spark, path)
    return fs.getFileStatus(hadoop_path).getModificationTime() / 1000


def get_size_in_bytes(spark: SparkSession, path: str) -> int:
    """Return the size of a file, or the total size of a directory tree."""
    fs, hadoop_path = _open(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def file_count(spark: SparkSession, path: str) -> int:
    """Return the number of files at or below a path."""
    fs, hadoop_path = _open(spark, path)
    return fs.getContentSummary(hadoop_path).getFileCount()


def create_marker(spark: SparkSession, path: str) -> None:
    """Create an empty marker file and any missing parent directories."""
    fs, hadoop_path = _open(spark, path)
    fs.create(hadoop_path, True).close()


def get_unique_attempt_option() -> tuple[str, int]:
    """Return a writer option (key, value) that stops an append committing a killed job's files.

    Hadoop's output committer commits everything in its attempt directory, and Spark otherwise
    always uses attempt ID 0.
    """
    return "mapreduce.job.application.attempt.id", secrets.randbits(31)


def overwrite(spark: SparkSession, writer: DataFrameWriter, folder: str) -> None:
    """Overwrite a directory and track the new data files as written by this application."""
    writer.mode("overwrite").save(folder)
    _written_paths.update(list_data_files(spark, folder))


def remove_if_written_here(spark: SparkSession, path: str) -> bool:
    """Delete a data file only if this application wrote it through ``overwrite``."""
    if path not in _written_paths:
        return False
    fs, hadoop_path = _open(spark, path)
    removed = fs.delete(hadoop_path, False)
    _written_paths.discard(path)
    return removed


class ScratchDirectory:
    """A new, randomly named temporary directory. This library deletes no other directories."""

    def __init__(self, spark: SparkSession, parent: str) -> None:
        self._spark = spark
        self.path = join_path(parent, uuid.uuid4().hex)
        fs, hadoop_path = _open(spark, self.path)
        fs.mkdirs(hadoop_path)

    def remove(self, *names: str) -> None:
        """Recursively delete the directory, or only the given subpath."""
        fs, hadoop_path = _open(self._spark, join_path(self.path, *names))
        fs.delete(hadoop_path, True)

    def remove_on_exit(self) -> None:
        """Delete the directory when the application exits."""
        fs, hadoop_path = _open(self._spark, self.path)
        fs.deleteOnExit(hadoop_path)
