"""Streams over landed files: restarts resume without loss or double counting."""

import datetime as dt
from decimal import Decimal

from compare import normalize
from starforge.operators.keyed_tables import KeyedStore
from starforge.sources.raw import RAW_SCHEMAS, source_stream
from starforge.streaming import movements as ms
from starforge.streaming import sales as ss

D = dt.date(2024, 5, 1)
T = dt.datetime(2024, 5, 2, 6)

# Made-up stock movements for these tests: a repeated line, a lower-case indicator,
# a NULL storage location, a NULL value and a posting loaded long after its date.
FIRST = [
    ("4900000001", "2024", "0001", "101", "M1", "1000", "0001", D, "S", Decimal("10.000"), Decimal("100.00"), "EUR", T),
    ("4900000001", "2024", "0001", "101", "M1", "1000", "0001", D, "S", Decimal("10.000"), Decimal("100.00"), "EUR", T),
    ("4900000002", "2024", "0001", "261", "M1", "1000", "0001", D, "H", Decimal("3.000"), None, "EUR", T),
    ("4900000003", "2024", "0001", "601", "M2", "1000", None, D, "h", Decimal("1.000"), Decimal("5.00"), "EUR", T),
    ("4900000004", "2024", "0001", "101", "M2", "1000", None, D, "S", Decimal("2.000"), Decimal("8.00"), "EUR", T),
]
SECOND = [
    ("4900000001", "2024", "0001", "101", "M1", "1000", "0001", D, "S", Decimal("10.000"), Decimal("100.00"), "EUR", T),
    ("4900000005", "2023", "0001", "551", "M1", "1000", "0001", dt.date(2023, 1, 9), "H", Decimal("1.000"),
     Decimal("9.00"), "EUR", T + dt.timedelta(days=400)),
    ("4900000004", "2024", "0001", "101", "M2", "1000", None, D, "S", Decimal("2.000"), Decimal("8.00"), "EUR",
     T + dt.timedelta(days=1)),
]


def _land(spark, landing, rows, part):
    spark.createDataFrame(rows, RAW_SCHEMAS["mseg"]).coalesce(1).write.mode("append").parquet(
        f"{landing}/mseg.parquet")


def _expected_balances(rows):
    seen = {r for r in rows if r[8] in ("S", "H")}
    out = {}
    for r in seen:
        k = (r[4], r[5], r[6])
        q, v, last, n = out.get(k, (Decimal(0), Decimal(0), None, 0))
        sign = 1 if r[8] == "S" else -1
        out[k] = (q + sign * r[9], v + sign * (r[10] or Decimal(0)), max(filter(None, [last, r[7]])), n + 1)
    return normalize(tuple(k) + v for k, v in out.items())


def test_stock_balance_stream_restarts_without_double_counting(spark, tmp_path):
    landing, table, ck = tmp_path / "landing", KeyedStore(spark, str(tmp_path / "balances"), 4), str(tmp_path / "ck")
    _land(spark, landing, FIRST, 0)
    ms.stock_balance_stream(source_stream(spark, str(landing), "mseg"), table, ck).awaitTermination()
    assert normalize(tuple(r) for r in ms.stock_balances(table).collect()) == _expected_balances(FIRST)
    _land(spark, landing, SECOND, 1)
    ms.stock_balance_stream(source_stream(spark, str(landing), "mseg"), table, ck).awaitTermination()
    # A restart with nothing new changes nothing.
    ms.stock_balance_stream(source_stream(spark, str(landing), "mseg"), table, ck).awaitTermination()
    got = normalize(tuple(r) for r in ms.stock_balances(table).collect())
    assert got == _expected_balances(FIRST + SECOND)


def test_movement_dedup_keeps_first_seen_line(spark, tmp_path):
    landing, table, ck = tmp_path / "landing", KeyedStore(spark, str(tmp_path / "dedup"), 4), str(tmp_path / "ck")
    _land(spark, landing, FIRST, 0)
    ms.movement_dedup_stream(source_stream(spark, str(landing), "mseg"), table, ck).awaitTermination()
    _land(spark, landing, SECOND, 1)
    ms.movement_dedup_stream(source_stream(spark, str(landing), "mseg"), table, ck).awaitTermination()
    rows = ms.deduplicated_movements(table).collect()
    keys = [(r.mblnr, r.mjahr, r.zeile) for r in rows]
    assert len(keys) == len(set(keys)) == 5
    m4 = [r for r in rows if r.mblnr == "4900000004"][0]
    assert m4._loaded_at == T  # the later re-delivery of the line was discarded


def test_load_quality_counts_every_received_row(spark, tmp_path):
    landing, table, ck = tmp_path / "landing", KeyedStore(spark, str(tmp_path / "q"), 2), str(tmp_path / "ck")
    t = dt.datetime(2024, 6, 1, 23, 59)
    items = [("1", "000010", None, "x", Decimal("0.000"), "EA", Decimal("-1.00"), "EUR", "1000", None, t),
             ("1", "000010", None, "x", Decimal("0.000"), "EA", Decimal("-1.00"), "EUR", "1000", None, t),
             ("2", "000010", "M", "x", None, "EA", None, "EUR", "1000", None, t + dt.timedelta(minutes=2))]
    spark.createDataFrame(items, RAW_SCHEMAS["vbap"]).write.parquet(f"{landing}/vbap.parquet")
    ss.load_quality_stream(source_stream(spark, str(landing), "vbap"), table, ck).awaitTermination()
    got = {r.load_day: tuple(r)[1:] for r in ss.load_quality(table).collect()}
    assert got == {dt.date(2024, 6, 1): (2, 2, 0, 2, 0, 0, 2), dt.date(2024, 6, 2): (1, 0, 1, 0, 0, 1, 0)}


def test_daily_revenue_stream_retracts_changed_and_returned_lines(spark, tmp_path):
    landing, ck = tmp_path / "landing", str(tmp_path / "ck")
    store = KeyedStore(spark, str(tmp_path / "rev"), 4)
    t0 = dt.datetime(2024, 3, 1, 5)
    day = dt.date(2024, 3, 1)
    # Made-up sales documents: two orders on one day, then a changed item and a return.
    h1 = [("0000000001", "OR", "1000", "10", "10", "C1", day, None, "A", t0),
          ("0000000002", "OR", "1000", "10", "10", "C2", day, None, "C", t0)]
    i1 = [("0000000001", "000010", "M1", "x", Decimal("1.000"), "EA", Decimal("10.00"), "EUR", "1000", None, t0),
          ("0000000001", "000020", "M2", "x", Decimal("1.000"), "EA", Decimal("5.00"), "EUR", "1000", None, t0),
          ("0000000002", "000010", "M1", "x", Decimal("1.000"), "EA", Decimal("7.00"), "USD", "1000", None, t0)]
    t1 = t0 + dt.timedelta(days=20)
    h2 = [("0000000002", "ZRE", "1000", "10", "10", "C2", day, None, "C", t1)]
    i2 = [("0000000001", "000010", "M1", "x", Decimal("2.000"), "EA", Decimal("20.00"), "EUR", "1000", None, t1)]

    def land(h, i):
        spark.createDataFrame(h, RAW_SCHEMAS["vbak"]).write.mode("append").parquet(f"{landing}/vbak.parquet")
        spark.createDataFrame(i, RAW_SCHEMAS["vbap"]).write.mode("append").parquet(f"{landing}/vbap.parquet")

    def run():
        ss.daily_revenue_stream(source_stream(spark, str(landing), "vbak"), source_stream(spark, str(landing), "vbap"),
                                store, ck).awaitTermination()
        return {(r.order_date, r.currency): (r.lines, r.orders, r.net_value)
                for r in ss.daily_revenue(store).collect()}

    land(h1, i1)
    assert run() == {(day, "EUR"): (2, 1, Decimal("15.00")), (day, "USD"): (1, 1, Decimal("7.00"))}
    land(h2, i2)
    # The changed item replaces its earlier value; the returned order leaves the totals.
    assert run() == {(day, "EUR"): (2, 1, Decimal("25.00"))}
    assert run() == {(day, "EUR"): (2, 1, Decimal("25.00"))}  # a restart with nothing new
