"""Small-file access through the session's Hadoop file systems.

Using Hadoop resolves paths the same way as Spark's readers and writers, with the same schemes
and credentials.
"""

import re

from pyspark.sql import SparkSession

_GLOB_CHARACTERS = re.compile(r"([\\*?\[\]{}])")


def join_path(directory: str, *parts: str) -> str:
    return "/".join([str(directory).rstrip("/"), *parts])


def escape_glob(path: str) -> str:
    """Escape glob characters so that Spark's readers treat the path literally."""
    return _GLOB_CHARACTERS.sub(r"\\\1", path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path) and fs.getFileStatus(hadoop_path).isFile()


def glob(spark: SparkSession, pattern: str) -> list[str]:
    fs, hadoop_path = _resolve_hadoop_path(spark, pattern)
    return sorted(
        status.getPath().toString() for status in fs.globStatus(hadoop_path) or []
    )


def read_text(spark: SparkSession, path: str) -> str:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return stream.readAllBytes().decode()
    finally:
        stream.close()


def rename(spark: SparkSession, path: str, new_path: str) -> None:
    """Rename a file or directory. Fails if the destination already exists."""
    (fs, src), (_, dst) = _resolve_hadoop_path(spark, path), _resolve_hadoop_path(
        spark, new_path
    )
    fs.mkdirs(dst.getParent())
    if fs.exists(dst) or not fs.rename(src, dst):
        raise OSError(f"cannot rename {path} to {new_path}")


def delete_recursively(spark: SparkSession, path: str) -> None:
    """Recursively delete a directory. Intended for directories this application created."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    fs.delete(hadoop_path, True)


class NewTextFile:
    """A line-by-line UTF-8 file writer that never overwrites an existing file."""

    def __init__(self, spark: SparkSession, path: str):
        fs, hadoop_path = _resolve_hadoop_path(spark, path)
        self._stream = fs.create(hadoop_path, False)

    def write_line(self, line: str) -> None:
        self._stream.write(f"{line}\n".encode())
        self._stream.hflush()

    def close(self) -> None:
        self._stream.close()

    def __enter__(self) -> "NewTextFile":
        return self

    def __exit__(self, *exc_info) -> None:
        self.close()


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(str(path))
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
