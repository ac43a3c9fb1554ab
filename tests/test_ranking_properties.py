"""Property: bucketed global ranks equal the single-window answer for any values and bucket count."""

from decimal import Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from starforge.operators.ranking import cumulative_share_desc, percent_rank_desc

values = st.lists(st.one_of(st.none(), st.integers(-300, 300).map(lambda c: Decimal(c) / 10)),
                  min_size=1, max_size=60)


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(vals=values, buckets=st.integers(2, 9))
def test_percent_rank_property(spark, vals, buckets):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(vals)], "id int, v decimal(15,1)")
    want = {r.id: r.p for r in df.select(
        "id", F.percent_rank().over(Window.orderBy(F.desc_nulls_first("v"))).alias("p")).collect()}
    got = {r.id: r.p for r in percent_rank_desc(df, "v", "p", buckets=buckets).collect()}
    assert got.keys() == want.keys() and all(abs(got[k] - want[k]) < 1e-12 for k in want)


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(vals=st.lists(st.integers(1, 40), min_size=1, max_size=60), buckets=st.integers(2, 9))
def test_running_share_property(spark, vals, buckets):
    rows = [(f"e{i:03d}", Decimal(v)) for i, v in enumerate(vals)]
    df = spark.createDataFrame(rows, "e string, v decimal(25,2)")
    order = sorted(rows, key=lambda r: (-r[1], r[0]))
    total, running, want = sum(v for _, v in rows), Decimal(0), {}
    for pos, (e, v) in enumerate(order, start=1):
        running += v
        want[e] = (pos, float(running) / float(total))
    got = {r.e: (r.rank_position, r.share) for r in cumulative_share_desc(df, "v", ["e"], buckets).collect()}
    assert got.keys() == want.keys()
    assert all(got[e][0] == want[e][0] and abs(got[e][1] - want[e][1]) < 1e-12 for e in want)
