"""Operators on small rows built here, checked against brute force or hand-worked answers."""

import datetime as dt
import hashlib
import random
from decimal import Decimal

from pyspark.sql import Window
from pyspark.sql import functions as F

from starforge.functions import calendar as cal
from starforge.functions.decode import material_type_desc, sales_region, sales_status, weight_category
from starforge.functions.keys import NULL_KEY_PART, date_surrogate_key, surrogate_key
from starforge.operators.dimensional import latest_per_key, scd2_intervals, version_numbers
from starforge.operators.quality import daily_count_anomalies
from starforge.operators.ranking import cumulative_share_desc, percent_rank_desc, top_k_per_group


def test_surrogate_key_replaces_nulls(spark):
    df = spark.createDataFrame([("0001", 2), (None, 1)], "a string, b int")
    got = sorted(r.k for r in df.select(surrogate_key("a", "b").alias("k")).collect())
    want = sorted(hashlib.md5(s.encode()).hexdigest() for s in ["0001-2", f"{NULL_KEY_PART}-1"])
    assert got == want


def test_date_key_hashes_midnight_text(spark):
    df = spark.createDataFrame([(dt.date(2020, 1, 1),)], "d date")
    assert df.select(date_surrogate_key("d")).first()[0] == hashlib.md5(b"2020-01-01 00:00:00").hexdigest()


def test_decodes_are_exact_and_default(spark):
    df = spark.createDataFrame([("C",), ("c",), (" C",), (None,)], "g string")
    assert [r[0] for r in df.select(sales_status("g")).collect()] == [
        "completed", "unknown", "unknown", "unknown"]
    df = spark.createDataFrame([("DE",), ("de",), ("BR",), ("MX",), (None,)], "c string")
    assert [r[0] for r in df.select(sales_region("c")).collect()] == ["EMEA", "Other", "Americas", "Other", "Other"]
    df = spark.createDataFrame([("FERT",), ("fert",), ("XXXX",)], "t string")
    assert [r[0] for r in df.select(material_type_desc("t")).collect()] == ["Finished Good", "Other", "Other"]


def test_weight_bands(spark):
    rows = [(None,), (Decimal("1.000"),), (Decimal("1.001"),), (Decimal("10.000"),), (Decimal("100.000"),),
            (Decimal("100.001"),), (Decimal("-5.000"),)]
    df = spark.createDataFrame(rows, "w decimal(13,3)")
    assert [r[0] for r in df.select(weight_category("w")).collect()] == [
        "Unknown", "Light", "Medium", "Medium", "Heavy", "Very Heavy", "Light"]


def test_fiscal_periods_every_month(spark):
    df = spark.createDataFrame([(dt.date(2024, m, 15),) for m in range(1, 13)], "d date")
    rows = df.select(cal.fiscal_year("d"), cal.fiscal_month("d"), cal.fiscal_quarter("d")).collect()
    for m, (fy, fm, fq) in zip(range(1, 13), rows):
        assert fy == (2025 if m >= 10 else 2024)
        assert fm == (m - 9 if m >= 10 else m + 3)
        assert fq == {10: 1, 11: 1, 12: 1, 1: 2, 2: 2, 3: 2, 4: 3, 5: 3, 6: 3}.get(m, 4)


def test_sunday_is_zero_and_names_are_padded(spark):
    df = spark.createDataFrame([(dt.date(2024, 3, 3),)], "d date")  # a Sunday
    r = df.select(cal.day_of_week_sunday0("d"), cal.padded_name("d", "EEEE"), cal.padded_name("d", "MMMM")).first()
    assert r[0] == 0 and r[1] == "Sunday   " and r[2] == "March    "


def test_versions_null_dates_last_and_intervals(spark):
    rows = [("C1", dt.date(2021, 1, 1), "a"), ("C1", None, "b"), ("C1", dt.date(2020, 1, 1), "c"),
            ("C2", dt.date(2022, 5, 1), "x"), ("C2", dt.date(2022, 5, 1), "y")]
    df = spark.createDataFrame(rows, "customer_id string, created_date date, name string")
    out = scd2_intervals(version_numbers(df, "customer_id", "created_date", ["name"]), "customer_id",
                         "created_date")
    got = {(r.customer_id, r.version_number): (r.valid_from, r.valid_to, r.is_current) for r in out.collect()}
    assert got[("C1", 1)] == (dt.date(2020, 1, 1), dt.date(2020, 12, 31), False)
    # The row before a NULL-dated one is current too, and the NULL-dated row is open-ended.
    assert got[("C1", 2)] == (dt.date(2021, 1, 1), dt.date(9999, 12, 31), True)
    assert got[("C1", 3)] == (None, dt.date(9999, 12, 31), True)
    # Tied dates: the first version ends the day before it starts.
    assert got[("C2", 1)] == (dt.date(2022, 5, 1), dt.date(2022, 4, 30), False)
    assert got[("C2", 2)] == (dt.date(2022, 5, 1), dt.date(9999, 12, 31), True)


def test_latest_per_key_prefers_latest_then_largest(spark):
    t1, t2 = dt.datetime(2024, 1, 1), dt.datetime(2024, 2, 1)
    df = spark.createDataFrame([("K", "old", t1), ("K", "a", t2), ("K", "b", t2), ("L", None, t1)],
                               "k string, v string, ts timestamp")
    got = {r.k: r.v for r in latest_per_key(df, ["k"], "ts").collect()}
    assert got == {"K": "b", "L": None}


def _random_values(n, seed):
    rnd = random.Random(seed)
    vals = []
    for _ in range(n):
        x = rnd.random()
        if x < 0.1:
            vals.append(None)
        elif x < 0.4:
            vals.append(Decimal("0.00"))  # a dominant value
        else:
            vals.append(Decimal(rnd.randint(-5000, 50000)) / 100)
    return vals


def test_bucketed_percent_rank_equals_window(spark):
    vals = _random_values(3000, 7)
    df = spark.createDataFrame([(i, v) for i, v in enumerate(vals)], "id int, v decimal(15,2)")
    want = {r.id: r.p for r in df.select("id", F.percent_rank().over(
        Window.orderBy(F.desc_nulls_first("v"))).alias("p")).collect()}
    got = {r.id: r.p for r in percent_rank_desc(df, "v", "p", buckets=7).collect()}
    assert got.keys() == want.keys()
    assert all(abs(got[k] - want[k]) < 1e-12 for k in want)


def test_percent_rank_of_a_single_row_is_zero(spark):
    df = spark.createDataFrame([(1, Decimal("5.00"))], "id int, v decimal(15,2)")
    assert percent_rank_desc(df, "v", "p").first().p == 0.0


def test_bucketed_running_share_equals_window(spark):
    rnd = random.Random(3)
    rows = [(f"E{i:04d}", Decimal(rnd.choice([100, 250, 999, rnd.randint(1, 10 ** 6)])) / 100) for i in range(2000)]
    df = spark.createDataFrame(rows, "e string, v decimal(25,2)")
    order = Window.orderBy(F.desc("v"), F.asc("e"))
    total = float(sum(v for _, v in rows))
    want = {r.e: (r.pos, r.run) for r in df.select(
        "e", F.row_number().over(order).alias("pos"),
        F.sum("v").over(order.rowsBetween(Window.unboundedPreceding, 0)).alias("run")).collect()}
    got = cumulative_share_desc(df, "v", ["e"], buckets=5).collect()
    assert len(got) == len(want)
    for r in got:
        pos, run = want[r.e]
        assert r.rank_position == pos
        assert abs(r.share - float(run) / total) < 1e-12


def test_top_k_per_group_equals_sorting(spark):
    rnd = random.Random(11)
    rows = [(rnd.choice("ABC"), f"c{i}", rnd.choice([None, 1, 2, 3, rnd.randint(1, 50)])) for i in range(400)]
    df = spark.createDataFrame(rows, "g string, c string, v int")
    got = {(r.g, r.position): r.c for r in top_k_per_group(
        df, ["g"], [F.desc_nulls_last("v"), F.asc("c")], 3).collect()}
    for g in "ABC":
        members = sorted((r for r in rows if r[0] == g), key=lambda r: (r[2] is None, -(r[2] or 0), r[1]))
        for pos, r in enumerate(members[:3], start=1):
            assert got[(g, pos)] == r[1]


def test_anomaly_with_zero_deviation_flags_any_change(spark):
    start = dt.date(2024, 1, 1)
    counts = [(start + dt.timedelta(days=i), 5) for i in range(40)]
    counts[35] = (counts[35][0], 6)  # the only change
    daily = spark.createDataFrame(counts, "day date, n long")
    out = daily_count_anomalies(spark, daily, "day", start, start + dt.timedelta(days=39), 28, 3.0,
                                first_day=start + dt.timedelta(days=28)).collect()
    assert [r.day for r in out][0] == start + dt.timedelta(days=35)


def test_pair_count_equals_join_count(spark):
    from starforge.operators.dimensional import pair_count
    rnd = random.Random(5)
    # One hot key holds a third of the right side; NULL keys never join.
    left = [(rnd.choice(["H", "a", "b", None]),) for _ in range(300)]
    right = [("H",) if i % 3 == 0 else (rnd.choice(["a", "c", None]),) for i in range(900)]
    ldf = spark.createDataFrame(left, "k string")
    rdf = spark.createDataFrame(right, "k string")
    assert pair_count(ldf, rdf, "k").first().row_count == ldf.join(rdf, "k").count()


def test_model_scan_prefers_session_view_then_stored_mart(spark, tmp_path):
    from starforge.sources.catalog import Warehouse, model_scan
    wh = Warehouse(spark, root=str(tmp_path / "wh"), base="scan")
    wh.materialize_table(spark.createDataFrame([(1,)], "x int"), "some_mart")
    wh.materialize_view(spark.createDataFrame([(2,), (3,)], "x int"), "some_view")
    assert model_scan(spark, "some_view").count() == 2
    assert model_scan(spark, "some_mart", wh).count() == 1
