"""Where models live: staging views, mart tables and scratch state.

Staging models are lazy DataFrames published as session views under their own
names; a full build also publishes them as persistent views of the ``<base>_staging`` schema. Marts are Parquet tables registered in the ``<base>_analytics`` schema;
each build is a new folder under ``<root>/<schema>/<table>`` and becomes the
table once complete, so a stopped build leaves no trace in it. The root is an
argument; by default it is the session's ``spark.sql.warehouse.dir``.

Lineage is cut by writing tables or by ``DataFrame.checkpoint()`` into the
cluster's shared ``spark.checkpoint.dir``; nothing is written to a
machine-local temporary folder.
"""

from __future__ import annotations

import threading
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

CHECKPOINT_CONF = "spark.checkpoint.dir"
# A table's name is dropped and created again in two steps that threads must not mix.
_PUBLISHING = threading.Lock()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder the cluster names; also registers it for ``checkpoint()``."""
    root = spark.conf.get(CHECKPOINT_CONF, None)
    if not root:
        raise RuntimeError(f"{CHECKPOINT_CONF} is not set; point it at a shared folder")
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def scratch_path(spark: SparkSession, *parts: str) -> str:
    """A fresh, unique folder under the checkpoint root for one run of a job."""
    return "/".join([checkpoint_root(spark), "starforge", *parts, uuid.uuid4().hex])


class Warehouse:
    """Names and writes the models of one warehouse.

    Staging models are session temporary views named after the model (such
    views carry no schema). Marts are tables of the ``<base>_analytics`` schema;
    other stored results use ``<base>_intermediate``, ``<base>_quality`` and
    ``<base>_seeds``. Every schema is a folder under ``root``.
    """

    def __init__(self, spark: SparkSession, root: str | None = None, base: str = "erp"):
        self.spark = spark
        self.root = (root or spark.conf.get("spark.sql.warehouse.dir")).rstrip("/")
        self.base = base
        self.analytics_schema = f"{base}_analytics"
        self.staging_schema = f"{base}_staging"

    # -- paths and names ---------------------------------------------------------------
    def table_path(self, name: str, schema: str | None = None) -> str:
        return f"{self.root}/{schema or self.analytics_schema}/{name}"

    def qualified(self, name: str, schema: str | None = None) -> str:
        return f"{schema or self.analytics_schema}.{name}"

    # -- staging views -----------------------------------------------------------------
    def materialize_view(self, df: DataFrame, name: str) -> DataFrame:
        """Publish a staging model as a session view; it stays lazy."""
        df.createOrReplaceTempView(name)
        return df

    def publish_view(self, name: str, query: str, schema: str | None = None) -> None:
        """Publish a query as a persistent view, which other sessions of the catalog see too."""
        schema = schema or self.staging_schema
        self._ensure_schema(schema)
        self.spark.sql(f"CREATE OR REPLACE VIEW {schema}.{name} AS {query}")

    def register_files(self, name: str, path: str, columns: StructType, schema: str) -> None:
        """Name landed Parquet files as an external table with declared columns; they stay where they are."""
        self._ensure_schema(schema)
        with _PUBLISHING:
            self.spark.sql(f"DROP TABLE IF EXISTS {schema}.{name}")
            self.spark.catalog.createTable(f"{schema}.{name}", path=path, source="parquet", schema=columns)

    # -- mart tables -------------------------------------------------------------------
    def _ensure_schema(self, schema: str) -> None:
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS {schema} LOCATION '{self.root}/{schema}'")

    def _publish(self, name: str, schema: str, path: str, partitioned: bool) -> None:
        """Let the table's name point to a finished build."""
        with _PUBLISHING:
            self.spark.sql(f"DROP TABLE IF EXISTS {schema}.{name}")
            self.spark.catalog.createTable(f"{schema}.{name}", path=path, source="parquet")
            if partitioned:
                self.spark.sql(f"MSCK REPAIR TABLE {schema}.{name}")

    def materialize_table(self, df: DataFrame, name: str, schema: str | None = None,
                          partition_by: Sequence[str] = (), replace_partitions: bool = False,
                          rebalance: bool = False) -> DataFrame:
        """Write a mart as Parquet and register it; returns a DataFrame over what was written.

        Every build goes to a folder of its own and the table's name moves to it only
        once it is complete. So builds that run at the same time don't disturb each
        other, and a result stays readable after later builds. Old builds are left to
        the platform's retention rules.

        With ``replace_partitions`` the table keeps its partitions that ``df`` has no
        rows for (e.g. other snapshot days); otherwise it is replaced whole. Each partition has
        a location of its own in the catalog, so the others are neither read nor written. With
        ``rebalance`` the rows are first gathered by partition value into few,
        evenly sized tasks (adaptive execution splits large values), so that a
        table with many partition values gets few files per value instead of one
        per task and value; it costs a shuffle, so coarse layouts skip it.
        """
        schema = schema or self.analytics_schema
        self._ensure_schema(schema)
        path = f"{self.table_path(name, schema)}/{uuid.uuid4().hex}"
        if partition_by and rebalance:
            df = df.hint("rebalance", *partition_by)
        df.write.partitionBy(*partition_by).parquet(path)
        written = self.spark.read.schema(df.schema).parquet(path).select(*df.columns)
        if replace_partitions:
            self._publish_partitions(name, schema, path, written, partition_by)
        else:
            self._publish(name, schema, path, bool(partition_by))
        return written

    def _publish_partitions(self, name: str, schema: str, path: str, written: DataFrame,
                            partition_by: Sequence[str]) -> None:
        """Let the partitions just written take their places in the table; their values are dates, numbers or codes."""
        table = f"{schema}.{name}"
        columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in written.schema)
        with _PUBLISHING:
            self.spark.sql(f"CREATE TABLE IF NOT EXISTS {table} ({columns}) USING parquet "
                           f"PARTITIONED BY ({', '.join(partition_by)}) LOCATION '{self.table_path(name, schema)}'")
            for row in written.select(*partition_by).distinct().collect():
                values = ", ".join(f"{c} = '{row[c]}'" for c in partition_by)
                folder = "/".join([path, *(f"{c}={row[c]}" for c in partition_by)])
                self.spark.sql(f"ALTER TABLE {table} ADD IF NOT EXISTS PARTITION ({values}) LOCATION '{folder}'")
                self.spark.sql(f"ALTER TABLE {table} PARTITION ({values}) SET LOCATION '{folder}'")

    def publish_part(self, name: str, table: str, column: str, value: str, schema: str | None = None) -> None:
        """Publish the rows of a stored table with one value of a partition column as a view without that column."""
        schema = schema or self.analytics_schema
        self.spark.sql(f"CREATE OR REPLACE VIEW {schema}.{name} AS "
                       f"SELECT * EXCEPT ({column}) FROM {schema}.{table} WHERE {column} = '{value}'")

    def table(self, name: str, schema: str | None = None) -> DataFrame:
        """Read a stored mart (registered in this session, else straight from its folder)."""
        schema = schema or self.analytics_schema
        q = f"{schema}.{name}"
        if self.spark.catalog.tableExists(q):
            self.spark.sql(f"REFRESH TABLE {q}")
            return self.spark.table(q)
        return self.spark.read.parquet(self.table_path(name, schema))

    def has_table(self, name: str, schema: str | None = None) -> bool:
        return self.spark.catalog.tableExists(self.qualified(name, schema))


def model_scan(spark: SparkSession, name: str, warehouse: Warehouse | None = None) -> DataFrame:
    """A model built earlier: a session staging view of that name, else a stored mart."""
    if spark.catalog.tableExists(name):
        return spark.table(name)
    return (warehouse or Warehouse(spark)).table(name)
