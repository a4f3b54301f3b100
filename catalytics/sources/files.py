"""File utilities built on the Hadoop FileSystem API, so they support any path Spark can read."""

import posixpath
import uuid
from collections.abc import Iterator

from pyspark.sql import SparkSession
from pyspark.sql.streaming import DataStreamReader

join = posixpath.join


class MissingInputError(FileNotFoundError):
    """Raised when a job's input does not exist, before any processing starts."""

    def __init__(self, what: str, path: str):
        super().__init__(f"{what} not found at {path}")


def locate(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` for a path string."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at the path."""
    fs, hadoop_path = locate(spark, path)
    return fs.exists(hadoop_path)


def require_path(spark: SparkSession, path: str, what: str) -> str:
    """Return the path if it exists, otherwise raise ``MissingInputError``."""
    if not exists(spark, path):
        raise MissingInputError(what, path)
    return path


def ensure_folder(spark: SparkSession, path: str) -> None:
    """Create a folder and its parents if they do not exist."""
    fs, hadoop_path = locate(spark, path)
    fs.mkdirs(hadoop_path)


def list_children(spark: SparkSession, folder: str, pattern: str = "*") -> list[str]:
    """Return the sorted child names matching a glob, or an empty list if the folder is missing."""
    return sorted(iter_children_reversed(spark, folder, pattern))


def iter_children_reversed(
    spark: SparkSession, folder: str, pattern: str = "*"
) -> Iterator[str]:
    """Iterate over matching child names in reverse order, fetching each from the JVM lazily."""
    fs, glob_path = locate(spark, join(folder, pattern))
    statuses = fs.globStatus(glob_path) or ()
    return (statuses[i].getPath().getName() for i in reversed(range(len(statuses))))


def count_files(spark: SparkSession, path: str) -> int:
    """Count the files at a path recursively, excluding top-level markers such as ``_SUCCESS``."""
    fs, hadoop_path = locate(spark, path)
    return fs.getContentSummary(hadoop_path).getFileCount() - len(
        list_children(spark, path, "_*")
    )


def count_bytes(spark: SparkSession, path: str) -> int:
    """Return the total size in bytes of all files at or below a path."""
    fs, hadoop_path = locate(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def folder_depth(spark: SparkSession, path: str) -> int:
    """Return the depth of a folder, or of a file's parent folder, below the file system root."""
    fs, hadoop_path = locate(spark, path)
    return (
        fs.makeQualified(hadoop_path).depth() - fs.getFileStatus(hadoop_path).isFile()
    )


def write_text(spark: SparkSession, path: str, text: str = "") -> None:
    """Write a small text file atomically: an interruption leaves the old or the new content."""
    fs, target_path = locate(spark, path)
    _, temp_path = locate(
        spark, join(posixpath.dirname(path), f"_draft-{uuid.uuid4().hex}")
    )
    stream = fs.create(temp_path)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    if not fs.rename(temp_path, target_path):
        # Some file systems only rename onto an existing file via FileContext with OVERWRITE.
        hadoop = spark._jvm.org.apache.hadoop.fs
        rename_options = spark.sparkContext._gateway.new_array(hadoop.Options.Rename, 1)
        rename_options[0] = hadoop.Options.Rename.OVERWRITE
        file_context = hadoop.FileContext.getFileContext(fs.getUri(), fs.getConf())
        file_context.rename(temp_path, target_path, rename_options)


def read_text(spark: SparkSession, path: str) -> str:
    """Return the contents of a small text file."""
    fs, hadoop_path = locate(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def file_stream_reader(
    spark: SparkSession, files_per_batch: int | None = None
) -> DataStreamReader:
    """Create a streaming file reader that does not skip files based on their age."""
    reader = spark.readStream.option("maxFileAge", "36500d")
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    )
