"""Marts belong to the extracts they were built from, whatever else is built meanwhile."""

import shutil
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import functions as F

from starforge import jobs, session
from starforge.sources.raw import RAW_SCHEMAS


def test_a_mart_needs_only_its_own_extracts(spark, sf0001, tmp_path):
    shutil.copy(f"{sf0001}/lfa1.parquet", tmp_path / "lfa1.parquet")
    assert jobs.dim_vendor(spark, str(tmp_path)).count() > 0


def test_builds_at_the_same_time_keep_their_rows(spark, sf0001, odd_dir):
    sources = [sf0001, odd_dir] * 3
    alone = {s: jobs.dim_customer(spark, s).count() for s in set(sources)}
    with ThreadPoolExecutor(3) as pool:
        built = list(pool.map(lambda s: jobs.dim_customer(spark, s), sources))
    assert [b.count() for b in built] == [alone[s] for s in sources]


def test_changed_extracts_give_changed_marts(spark, sf0001, tmp_path):
    rows = spark.read.parquet(f"{sf0001}/kna1.parquet")
    rows.write.parquet(str(tmp_path / "kna1.parquet"))
    before = jobs.ensure_marts(spark, str(tmp_path)).mart("dim_customer")
    n = before.count()
    rows.write.mode("append").parquet(str(tmp_path / "kna1.parquet"))
    assert jobs.ensure_marts(spark, str(tmp_path)).mart("dim_customer").count() == 2 * n
    assert before.count() == n


@pytest.fixture
def extracts_of_two_years(spark, tmp_path):
    """Made-up extracts: 4000 orders of one line each over two years, the first order twice."""
    orders = spark.range(0, 4000, numPartitions=8).select(
        F.lpad(F.col("id").cast("string"), 10, "0").alias("doc"), F.date_add(F.lit("2024-01-01"), (F.col("id") % 731).cast("int")).alias("day"))
    headers = orders.select(F.col("doc").alias("vbeln"), F.lit("OR").alias("auart"), F.lit("C1").alias("kunnr"), F.col("day").alias("erdat"))
    rows = {"vbak": headers.unionByName(headers.where("vbeln = '0000000000'")),
            "vbap": orders.select(F.col("doc").alias("vbeln"), F.lit("10").alias("posnr"), F.lit("M1").alias("matnr"), F.lit(1).alias("netwr")),
            "kna1": spark.sql("SELECT 'C1' AS kunnr, false AS loevm"), "mara": spark.sql("SELECT 'M1' AS matnr, false AS lvorm"),
            "lfa1": spark.sql("SELECT 'V1' AS lifnr, false AS loevm"), "ekko": spark.sql("SELECT 'P1' AS ebeln, 'V1' AS lifnr"),
            "ekpo": spark.sql("SELECT 'P1' AS ebeln, '1' AS ebelp")}
    for name, df in rows.items():
        df.select(*[(F.col(f.name) if f.name in df.columns else F.lit(None)).cast(f.dataType).alias(f.name)
                    for f in RAW_SCHEMAS[name]]).write.parquet(str(tmp_path / f"{name}.parquet"))
    return str(tmp_path)


@pytest.fixture
def one_partition(spark, monkeypatch):
    """Shuffles of one partition that adaptive execution doesn't join, and extracts that count as large."""
    monkeypatch.setattr(session, "BYTES_PER_PARTITION", 1000)
    conf = {"spark.sql.shuffle.partitions": "1", "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
            "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k", session.INITIAL_PARTITIONS_CONF: None}
    before = {k: spark.conf.get(k, None) for k in conf}
    for settings in (conf, before):
        for k, v in settings.items():
            spark.conf.set(k, v) if v else spark.conf.unset(k)
        if settings is conf:
            yield


def test_sales_fact_is_gathered_by_year(spark, extracts_of_two_years):
    files = jobs.fct_sales(spark, extracts_of_two_years).inputFiles()
    assert len(files) == 2


def test_values_of_large_extracts_are_counted_in_many_tasks(spark, extracts_of_two_years, one_partition):
    jobs.check_unique(spark, extracts_of_two_years)
    orders = jobs.source_scan(spark, extracts_of_two_years, "vbak")
    counted = orders.groupBy("vbeln").count().select(F.spark_partition_id()).distinct().count()
    assert counted > 1


def test_report_on_large_extracts(spark, extracts_of_two_years, one_partition):
    report = jobs.quality_report(spark, extracts_of_two_years)
    assert int(spark.conf.get(session.INITIAL_PARTITIONS_CONF)) > 1
    found = {(r.table_name, r.column_name): r.failures for r in report.where("check_name = 'unique' AND NOT passed").collect()}
    assert found == {("vbak", "vbeln"): 1, ("fct_sales", "sales_key"): 1}
    assert report.count() == 50
