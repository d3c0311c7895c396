"""File operations that Spark's readers and writers do not provide, for any Hadoop-compatible file system."""

import re
from contextlib import closing

from pyspark.sql import SparkSession
from pyspark.sql.streaming import DataStreamReader

# With the default `maxFileAge`, a stream would skip files copied in with a modification time over a week old.
UNLIMITED_FILE_AGE = "36500d"


def _get_fs_and_path(spark: SparkSession, path: str):
    # Use getattr because dotted access would trigger a classpath lookup for each segment of the name.
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def list_dir(spark: SparkSession, directory: str) -> list[str]:
    """Return the sorted entry names in a directory, or an empty list if it does not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, directory)
    return (
        sorted(entry.getPath().getName() for entry in fs.listStatus(hadoop_path))
        if fs.exists(hadoop_path)
        else []
    )


def glob_paths(spark: SparkSession, directory: str, pattern: str) -> list[str]:
    """Return the sorted paths under a directory that match a glob pattern."""
    fs, hadoop_path = _get_fs_and_path(
        spark, re.sub(r"[][*?{}\\]", r"\\\g<0>", directory) + "/" + pattern
    )
    return sorted(
        entry.getPath().toString() for entry in fs.globStatus(hadoop_path) or ()
    )


def rename(spark: SparkSession, path: str, new_path: str) -> None:
    fs, source_path = _get_fs_and_path(spark, path)
    if not fs.rename(source_path, _get_fs_and_path(spark, new_path)[1]):
        raise OSError(f"could not rename {path} to {new_path}")


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty file and any missing parent directories."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.createNewFile(hadoop_path)


def write_text(spark: SparkSession, path: str, text: str) -> None:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    with closing(fs.create(hadoop_path, False)) as output_stream:
        output_stream.write(text.encode())


def read_text(spark: SparkSession, path: str) -> str:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    with closing(fs.open(hadoop_path)) as input_stream:
        return input_stream.readAllBytes().decode()


def stream_reader(
    spark: SparkSession, batch_bytes: int | None = None
) -> DataStreamReader:
    """Return a stream reader for new files of any age, limiting micro-batches to about `batch_bytes` if set."""
    reader = spark.readStream.option("maxFileAge", UNLIMITED_FILE_AGE)
    return reader.option("maxBytesPerTrigger", batch_bytes) if batch_bytes else reader
