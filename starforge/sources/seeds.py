"""Typed loading of static reference-data files (seeds) into warehouse tables.

Seeds are small CSV files kept with the project (code lists, mappings). They
are read with a declared schema and ``FAILFAST``, so a malformed row stops the
load instead of becoming NULLs, and written as a mart table before the build.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from starforge.sources.catalog import Warehouse


def load_seed(spark: SparkSession, path: str, schema: T.StructType, header: bool = True,
              delimiter: str = ",", null_value: str | None = None, multi_line: bool = False) -> DataFrame:
    """Read a CSV seed with a declared schema; a row that does not fit fails the read.

    With a header, its column names must match the schema. ``null_value`` names
    the text that stands for NULL, so that NULL and the empty string stay apart.
    """
    reader = (spark.read.schema(schema).option("header", header).option("delimiter", delimiter)
              .option("mode", "FAILFAST").option("enforceSchema", not header)
              .option("multiLine", multi_line))
    if null_value is not None:
        reader = reader.option("nullValue", null_value)
    return reader.csv(path)


def materialize_seed(warehouse: Warehouse, path: str, schema: T.StructType, name: str,
                     header: bool = True, null_value: str | None = None,
                     multi_line: bool = False) -> DataFrame:
    """Load a seed and store it as a table of the seeds schema; returns the stored table."""
    df = load_seed(warehouse.spark, path, schema, header, null_value=null_value, multi_line=multi_line)
    return warehouse.materialize_table(df, name, schema=f"{warehouse.base}_seeds")
