"""Intermediate tables in the folder that all executors share."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tideline.session import new_run_dir


CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def _write(df: DataFrame, path: str) -> None:
    """Write ``df``, whose shuffle files Spark then deletes, since later steps read the table instead."""
    conf = df.sparkSession.conf
    before = conf.get(CLEANUP, "false")
    conf.set(CLEANUP, "true")
    try:
        df.write.parquet(path)
    finally:
        conf.set(CLEANUP, before)


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet under ``spark.checkpoint.dir`` and read it back.

    What follows starts from the files, so it neither repeats the work before
    it nor depends on an executor that may be lost.
    """
    path = new_run_dir(df.sparkSession, name)
    _write(df, path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


class Scratch:
    """Intermediate tables of one run that are not needed beyond it."""

    def __init__(self, spark: SparkSession, name: str):
        self.spark, self.folder, self.tables = spark, new_run_dir(spark, name), 0

    def stored(self, df: DataFrame) -> DataFrame:
        self.tables += 1
        path = f"{self.folder}/{self.tables}"
        _write(df, path)
        return self.spark.read.schema(df.schema).parquet(path)

    def discard(self) -> None:
        """Delete this run's tables; nothing may read them afterwards."""
        path = self.spark._jvm.org.apache.hadoop.fs.Path(self.folder)
        path.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(path, True)
