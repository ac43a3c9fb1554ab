"""Intermediate tables of one run of an operator."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starforge.sources.catalog import scratch_path


class Scratch:
    """A folder of its own under the shared checkpoint folder, for tables that later steps read again.

    Unlike ``checkpoint()`` it stores columns compressed, and the folder can go as soon as
    nothing reads it any more.
    """

    def __init__(self, spark: SparkSession, name: str):
        self.spark = spark
        self.path = scratch_path(spark, name)
        self.tables = 0

    def store(self, rows: DataFrame) -> DataFrame:
        self.tables += 1
        path = f"{self.path}/{self.tables}"
        rows.write.option("compression", "zstd").parquet(path)
        return self.spark.read.schema(rows.schema).parquet(path)

    def remove(self) -> None:
        """Delete the folder made for this run."""
        folder = self.spark._jvm.org.apache.hadoop.fs.Path(self.path)
        folder.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(folder, True)
