"""File system operations using the Hadoop API, so they work on any storage Spark can write to."""

from collections.abc import Sequence

from pyspark.sql import SparkSession


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at `path`."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified form of `path`, including its file system scheme."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def _matches(spark: SparkSession, pattern: str) -> Sequence:
    fs, hadoop_path = _get_fs_and_path(spark, pattern)
    return fs.globStatus(hadoop_path) or ()


def glob(spark: SparkSession, pattern: str) -> list[str]:
    """Return the fully qualified paths that match a glob pattern, sorted by name."""
    return sorted(status.getPath().toString() for status in _matches(spark, pattern))


def last_match(spark: SparkSession, pattern: str) -> str | None:
    """Return the last `glob` match without fetching the others, or None if nothing matches."""
    matches = _matches(spark, pattern)
    return matches[len(matches) - 1].getPath().toString() if matches else None


def require_input(spark: SparkSession, path: str) -> None:
    """Fail fast if a file, directory or glob pattern matches nothing."""
    if not _matches(spark, path):
        raise FileNotFoundError(f"Input not found: {path}")


def require_replaceable(spark: SparkSession, path: str, *allowed_patterns: str) -> None:
    """Fail unless `path` is free or looks like an earlier output, so a wrong path costs no data.

    Such an output holds only names that match the `contents` patterns, and Spark's hidden files.
    """
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if not fs.exists(hadoop_path):
        return
    expected = _matches(
        spark, f"{path}/{{_*,.*.crc,.spark-staging-*,{','.join(allowed_patterns)}}}"
    )
    if len(fs.listStatus(hadoop_path)) > len(expected):
        raise FileExistsError(
            f"{path} holds something other than an earlier output of this kind."
        )


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a directory and its parents if they do not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.mkdirs(hadoop_path)


def rename(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or directory. `target` must not already exist."""
    fs, source_path = _get_fs_and_path(spark, source)
    if exists(spark, target) or not fs.rename(
        source_path, _get_fs_and_path(spark, target)[1]
    ):
        raise OSError(f"Could not rename {source} to {target}")


def write_marker(spark: SparkSession, path: str, text: str) -> None:
    """Write a short string to a marker file, overwriting any existing file."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def read_marker(spark: SparkSession, path: str) -> str | None:
    """Return the string written by `write_marker`, or None if the file does not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if not fs.exists(hadoop_path):
        return None
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()
