"""Folders that jobs share, through Hadoop's file system: any store Spark can reach."""

from __future__ import annotations

from pyspark.sql import SparkSession


def file_system(spark: SparkSession, path: str):
    """The file system of ``path`` and the class of its paths."""
    to_path = spark._jvm.org.apache.hadoop.fs.Path
    return to_path(path).getFileSystem(spark._jsc.hadoopConfiguration()), to_path


def make_folder(spark: SparkSession, path: str) -> None:
    fs, to_path = file_system(spark, path)
    fs.mkdirs(to_path(path))


def is_written(spark: SparkSession, path: str) -> bool:
    """Whether a Spark write to the folder ``path`` has finished."""
    fs, to_path = file_system(spark, path)
    return fs.exists(to_path(f"{path}/_SUCCESS"))


def names_in(spark: SparkSession, path: str) -> list[str]:
    """Names in a folder, none where it doesn't exist."""
    fs, to_path = file_system(spark, path)
    if not fs.exists(to_path(path)):
        return []
    return sorted(f.getPath().getName() for f in fs.listStatus(to_path(path)))
