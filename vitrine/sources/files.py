"""File and directory utilities for any Hadoop-compatible file system."""

from collections.abc import Iterable
from uuid import uuid4

from pyspark.sql import SparkSession


def _get_filesystem_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.exists(hadoop_path)


def glob_exists(spark: SparkSession, pattern: str) -> bool:
    """Return whether any file or directory matches a glob pattern."""
    fs, hadoop_path = _get_filesystem_and_path(spark, pattern)
    return bool(fs.globStatus(hadoop_path))


def list_names(spark: SparkSession, directory: str) -> list[str]:
    """Return the sorted entry names in ``directory``, or an empty list if it does not exist."""
    fs, hadoop_path = _get_filesystem_and_path(spark, directory)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def size(spark: SparkSession, path: str) -> int:
    """Return the size in bytes of a file, or of all files under a directory."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def sizes(spark: SparkSession, paths: Iterable[str]) -> list[int]:
    """Return the size in bytes of each file, listing each directory only once."""
    sizes_by_dir, file_sizes = {}, []
    for path in paths:
        directory, _, name = path.rpartition("/")
        if directory not in sizes_by_dir:
            fs, hadoop_path = _get_filesystem_and_path(spark, f"{directory}/")
            statuses = fs.listStatus(hadoop_path)
            sizes_by_dir[directory] = {
                status.getPath().getName(): status.getLen() for status in statuses
            }
        file_sizes.append(sizes_by_dir[directory][name])
    return file_sizes


def move(spark: SparkSession, source: str, target: str) -> None:
    """Move a fully written file or directory to ``target``, which must not exist."""
    fs, source_path = _get_filesystem_and_path(spark, source)
    _, target_path = _get_filesystem_and_path(spark, target)
    if fs.exists(target_path):
        raise FileExistsError(target)
    fs.mkdirs(target_path.getParent())
    if not fs.rename(source_path, target_path):
        raise OSError(f"could not move {source} to {target}")


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Create or overwrite a small UTF-8 file."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def publish_text(spark: SparkSession, path: str, text: str) -> None:
    """Atomically create a small UTF-8 file at ``path``, which must not exist."""
    temp_path = f"{path.rpartition('/')[0]}/.draft-{uuid4().hex}"
    write_text(spark, temp_path, text)
    move(spark, temp_path, path)


def remove(spark: SparkSession, path: str) -> None:
    """Recursively delete a file or directory. Use only on paths created by the running job."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    fs.delete(hadoop_path, True)


def read_bytes(spark: SparkSession, path: str, max_bytes: int) -> bytes:
    """Read a file's contents, raising ``ValueError`` if it is larger than ``max_bytes``."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    file_size = fs.getFileStatus(hadoop_path).getLen()
    if file_size > max_bytes:
        raise ValueError(
            f"{path} has {file_size} bytes, more than the {max_bytes} allowed"
        )
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes())
    finally:
        stream.close()
