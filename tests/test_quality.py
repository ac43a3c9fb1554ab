"""Each kind of data check catches a fault injected into rows built here."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from starforge import jobs
from starforge.operators import quality as q
from starforge.plans import quality_checks

def test_checks_catch_injected_faults(spark):
    dim = spark.createDataFrame([("k1", "A"), ("k2", "B"), ("k2", "C"), (None, "D")], "key string, attr string")
    assert q.check_not_null(dim, "key").count() == 1
    dups = q.check_unique(dim, "key").collect()
    assert [(r.key, r.occurrences) for r in dups] == [("k2", 2)]
    fact = spark.createDataFrame([("f1", "k1"), ("f2", "k9"), ("f3", None), ("f4", "k9")], "id string, key string")
    assert sorted(r.id for r in q.check_relationship(fact, "key", dim, "key").collect()) == ["f2", "f4"]
    types = spark.createDataFrame([("FERT",), ("fert",), ("ZZZ",), ("ZZZ",), (None,)], "material_type string")
    got = {r.material_type: r.occurrences for r in quality_checks.check_accepted_material_types(types).collect()}
    assert got == {"fert": 1, "ZZZ": 2}
    vals = spark.createDataFrame([(Decimal("-0.01"),), (Decimal("0.00"),), (None,), (Decimal("5.00"),)],
                                 "v decimal(15,2)")
    assert q.check_range(vals, "v", 0, 1).count() == 2

def test_report_counts_failures_and_passes(spark):
    df = spark.createDataFrame([("a", 1), ("a", None), (None, 2)], "k string, n int")
    report = q.with_passed(q.union_all([q.not_null_failures(df, "t", ["k", "n"]), q.unique_failures(df, "t", "k")]))
    got = {(r.column_name, r.check_name): (r.failures, r.passed) for r in report.collect()}
    assert got == {("k", "not_null"): (1, False), ("n", "not_null"): (1, False), ("k", "unique"): (1, False)}
    try:
        q.assert_passed(report)
        raise AssertionError("a failed report must raise")
    except AssertionError as e:
        assert "3 data checks failed" in str(e)

def test_every_row_of_an_unknown_key_is_a_failure(spark, sf0001):
    tables = jobs._check_tables(spark, sf0001)
    # Made-up keys: every third line names an unknown customer, every other third none.
    third = F.pmod(F.xxhash64("sales_key"), F.lit(3))
    tables["fct_sales"] = tables["fct_sales"].withColumn(
        "customer_key", F.when(third == 0, F.concat(F.lit("unknown "), F.coalesce("plant", F.lit("?")))).when(third == 1, F.col("customer_key")))
    unknown = tables["fct_sales"].where("customer_key LIKE 'unknown %'")
    report = quality_checks.quality_report({}, tables)
    found = {(r.column_name, r.check_name): r.failures for r in report.where("table_name = 'fct_sales'").collect()}
    n = unknown.count()
    assert n > unknown.select("customer_key").distinct().count()
    assert found[("customer_key", "relationships")] == found[(None, "assert_no_orphan_sales")] == n
    assert found[("product_key", "relationships")] == 0
    keys = quality_checks.check_relationships(tables).where("relation = 'fct_sales.customer_key'")
    assert keys.agg(F.sum("child_rows")).first()[0] == n


def test_sales_line_reasons(spark):
    rows = [("s1", "o1", "010", "c", "p", "d", Decimal("1.00")),
            ("s2", None, "010", None, "p", None, Decimal("-1.00")),
            ("s3", "o3", "010", "c", None, "d", None),
            ("s3", "o3", "010", "c2", None, "d", None)]
    df = spark.createDataFrame(rows, "sales_key string, sales_order_id string, line_item string, "
                                     "customer_key string, product_key string, date_key string, "
                                     "net_value decimal(15,2)")
    got = {(r.sales_key, r.customer_key): r.reasons for r in quality_checks.sales_line_reasons(df).collect()}
    assert got[("s1", "c")] == []
    assert got[("s2", None)] == ["missing_order", "negative_value", "outside_calendar", "unknown_customer"]
    assert got[("s3", "c")] == ["duplicate_key", "missing_value", "unknown_product"]

def test_orphan_sales_skip_null_keys(spark):
    sales = spark.createDataFrame([("s1", "o1", "c1"), ("s2", "o2", None), ("s3", "o3", "cX")],
                                  "sales_key string, sales_order_id string, customer_key string")
    customers = spark.createDataFrame([("c1",)], "customer_key string")
    assert [r.sales_key for r in quality_checks.check_orphan_sales(sales, customers).collect()] == ["s3"]

def test_row_count_anomaly_fills_empty_days(spark):
    start = dt.date(2020, 1, 1)
    lines = [(start + dt.timedelta(days=i),) for i in range(60) for _ in range(3) if i != 45]
    lines += [(start + dt.timedelta(days=50),)] * 20
    df = spark.createDataFrame(lines, "order_date date")
    got = {r.day: r.line_count for r in quality_checks.row_count_anomaly(
        spark, df, start, start + dt.timedelta(days=59)).collect()}
    assert got[start + dt.timedelta(days=45)] == 0  # a day without lines counts as 0
    assert got[start + dt.timedelta(days=50)] == 23


def test_clean_and_quarantine_tables_partition_the_fact(spark, sf0001):
    from starforge import jobs
    quarantined = jobs.validate_sales_lines(spark, sf0001).count()
    clean = spark.table("erp_quality.fct_sales_clean")
    assert "reasons" not in clean.columns or clean.where("size(reasons) > 0").count() == 0
    assert quarantined + clean.count() == jobs.fct_sales(spark, sf0001).count()
