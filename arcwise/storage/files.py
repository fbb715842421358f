"""File operations built on the Hadoop FileSystem API, so they work on any path Spark can read."""

from __future__ import annotations

import posixpath
import re
import uuid

from pyspark.sql import DataFrame, SparkSession

# IDs and ranks have high cardinality, so skip dictionary encoding in favor of delta encoding.
PARQUET_OPTIONS = {"parquet.enable.dictionary": "false", "parquet.writer.version": "v2"}


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write `df` as Parquet and read it back. `path` must not already exist."""
    df.write.options(**PARQUET_OPTIONS).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def input_files(df: DataFrame) -> DataFrame:
    """Return the `uri` of each input file of `df`.

    The list is parallelized directly from Spark's file index, so it is never loaded into Python
    or embedded in a query plan.
    """
    spark = df.sparkSession
    array_seq = getattr(spark._jvm, "scala.collection.immutable.ArraySeq")
    string_encoder = getattr(spark._jvm, "org.apache.spark.sql.Encoders").STRING()
    uris = array_seq.unsafeWrapArray(df._jdf.inputFiles())
    num_partitions = spark.sparkContext.defaultParallelism
    uris_rdd = spark._jsc.sc().parallelize(
        uris, num_partitions, string_encoder.clsTag()
    )
    uris_jdf = spark._jsparkSession.createDataset(uris_rdd, string_encoder).toDF()
    return DataFrame(uris_jdf, spark).toDF("uri")


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a folder, including any missing parents."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    file_system.mkdirs(hadoop_path)


def make_temporary_folder(spark: SparkSession, parent: str, label: str) -> str:
    """Create a uniquely named folder under `parent` that is deleted on application exit."""
    path = posixpath.join(parent, f"{label}-{uuid.uuid4().hex}")
    make_folder(spark, path)
    remove_at_exit(spark, path)
    return path


def remove_at_exit(spark: SparkSession, path: str) -> None:
    """Mark a folder created by this run for deletion on application exit."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    file_system.deleteOnExit(hadoop_path)


def remove(spark: SparkSession, path: str) -> None:
    """Recursively delete a file or folder. Callers must only pass paths they created in this run."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    file_system.delete(hadoop_path, True)
    file_system.cancelDeleteOnExit(hadoop_path)


def change_suffixes(
    spark: SparkSession, folder: str, old_suffix: str, new_suffix: str
) -> None:
    """Change the suffix of the part files this run just wrote to `folder`."""
    for status in _glob_status(spark, folder, f"part-*{old_suffix}"):
        name = status.getPath().getName().removesuffix(old_suffix) + new_suffix
        file_system, target_path = _resolve_hadoop_path(
            spark, posixpath.join(folder, name)
        )
        if not file_system.rename(status.getPath(), target_path):
            raise OSError(f"could not name a file {name} in {folder}")


def find_last_matching_name(
    spark: SparkSession, folder: str, pattern: str
) -> str | None:
    """Return the alphabetically last name in `folder` that matches a glob pattern, if any."""
    statuses = _glob_status(spark, folder, pattern)
    return statuses[len(statuses) - 1].getPath().getName() if statuses else None


def names(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """Return the names in `folder` that match a glob pattern, in alphabetical order."""
    return [
        status.getPath().getName()
        for status in _glob_status(spark, folder, pattern) or []
    ]


def _glob_status(spark: SparkSession, folder: str, pattern: str):
    escaped_folder = re.sub(r"([*?\[\]{}\\])", r"\\\1", folder)
    file_system, hadoop_path = _resolve_hadoop_path(
        spark, posixpath.join(escaped_folder, pattern)
    )
    return file_system.globStatus(hadoop_path)


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = file_system.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def create_text(spark: SparkSession, path: str, text: str) -> None:
    """Atomically create a small UTF-8 file, without overwriting an existing one."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    _, temp_path = _resolve_hadoop_path(spark, f"{path}.{uuid.uuid4().hex}.draft")
    stream = file_system.create(temp_path, False)
    try:
        stream.write(bytearray(text.encode()))
    finally:
        stream.close()
    if file_system.exists(hadoop_path) or not file_system.rename(
        temp_path, hadoop_path
    ):
        raise FileExistsError(f"another job wrote {path} first")
