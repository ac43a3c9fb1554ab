"""Incremental loads do not depend on the batch split, and replays or restarts change nothing."""

import datetime as dt
from decimal import Decimal

from compare import normalize
from starforge.operators.keyed_tables import KeyedStore
from starforge.plans import incremental

T0 = dt.datetime(2024, 1, 1, 8)


def _ts(days):
    return T0 + dt.timedelta(days=days)


# Made-up extract rows for these tests: a header re-extracted as a return, a changed item,
# an item without header, a tie on load time and a repeated row.
HEADERS = [
    ("0000000001", "OR", "1000", "10", "10", "0000000100", dt.date(2024, 1, 1), None, "A", _ts(0)),
    ("0000000001", "OR", "1000", "10", "10", "0000000100", dt.date(2024, 1, 1), None, "C", _ts(40)),
    ("0000000002", "OR", "1000", "10", "10", "0000000101", dt.date(2024, 1, 3), None, "B", _ts(2)),
    ("0000000002", "ZRE", "1000", "10", "10", "0000000101", dt.date(2024, 1, 3), None, "B", _ts(90)),
    ("0000000003", None, "1000", "10", "10", "0000000102", dt.date(2024, 2, 3), None, "A", _ts(35)),
    ("0000000004", "OR", "2000", "20", "20", "0000000103", dt.date(2024, 3, 3), None, None, _ts(60)),
    ("0000000004", "OR", "2000", "20", "20", "0000000103", dt.date(2024, 3, 3), None, None, _ts(60)),
]
ITEMS = [
    ("0000000001", "000010", "M1", "t", Decimal("2.000"), "EA", Decimal("10.00"), "EUR", "1000", None, _ts(0)),
    ("0000000001", "000010", "M1", "t", Decimal("3.000"), "EA", Decimal("15.00"), "EUR", "1000", None, _ts(41)),
    ("0000000001", "000020", "M2", "t", Decimal("1.000"), "EA", None, "EUR", "1000", "0001", _ts(1)),
    ("0000000002", "000010", "M1", "t", Decimal("1.000"), "EA", Decimal("5.00"), "USD", "2000", None, _ts(2)),
    ("0000000004", "000010", "M3", "t", Decimal("4.000"), "EA", Decimal("-4.00"), "EUR", "2000", None, _ts(61)),
    ("0000000004", "000010", "M3", "u", Decimal("4.000"), "EA", Decimal("-4.00"), "EUR", "2000", None, _ts(61)),
    ("0000000009", "000010", "M1", "t", Decimal("1.000"), "EA", Decimal("1.00"), "EUR", "1000", None, _ts(5)),
]


def _frames(spark):
    from starforge.sources.raw import RAW_SCHEMAS
    return (spark.createDataFrame(HEADERS, RAW_SCHEMAS["vbak"]),
            spark.createDataFrame(ITEMS, RAW_SCHEMAS["vbap"]))


def _load(spark, tmp_path, name, bounds, buckets=4):
    vbak, vbap = _frames(spark)
    store = KeyedStore(spark, str(tmp_path / name), buckets)
    for b in bounds:
        incremental.load_sales_increment(vbak, vbap, store, b)
    return store, normalize(tuple(r) for r in incremental.sales_lines(store).collect())


def test_sales_load_independent_of_batches(spark, tmp_path):
    end = _ts(400)
    _, one = _load(spark, tmp_path, "one", [end])
    _, many = _load(spark, tmp_path, "many", [_ts(d) for d in (0, 1, 30, 41, 60, 89, 90)] + [end])
    assert one == many
    ids = sorted((r[0], r[1]) for r in one.elements())
    # Order 2 became a return, order 3 has no type and order 9 has no header.
    assert ids == [("0000000001", "000010"), ("0000000001", "000020"), ("0000000004", "000010")]
    latest = {(r[0], r[1]): r for r in one.elements()}
    assert latest[("0000000001", "000010")][10] == 3.0  # the changed item version wins
    assert latest[("0000000001", "000010")][12] == 15.0
    assert latest[("0000000001", "000010")][16] == "completed"  # with the re-extracted header status


def test_sales_load_replay_and_restart(spark, tmp_path):
    store, first = _load(spark, tmp_path, "r", [_ts(50)])
    vbak, vbap = _frames(spark)
    # Replaying the committed range changes nothing.
    change = store.change()
    incremental.merge_sales_batch(change, vbak.where(f"_loaded_at <= '{_ts(50)}'"),
                                  vbap.where(f"_loaded_at <= '{_ts(50)}'"))
    change.commit()
    again = normalize(tuple(r) for r in incremental.sales_lines(store).collect())
    assert again == first
    # A restart continues after the committed watermark.
    assert store.current().loaded_until == _ts(50)
    incremental.load_sales_increment(vbak, vbap, store, _ts(400))
    _, full = _load(spark, tmp_path, "full", [_ts(400)])
    assert normalize(tuple(r) for r in incremental.sales_lines(store).collect()) == full


# Made-up customer master rows: an unchanged re-extract, an address change, a late row
# between two versions, a same-day correction and a blocked row.
CUSTOMERS = [
    ("0000000100", "Acme", None, "DE", "01", "Berlin", "10115", "A 1", "0001", "RETL", "DE",
     dt.date(2020, 1, 1), False, _ts(0)),
    ("0000000100", "Acme", None, "DE", "01", "Berlin", "10115", "A 1", "0001", "RETL", "DE",
     dt.date(2020, 6, 1), False, _ts(10)),
    ("0000000100", "Acme", None, "DE", "01", "Hamburg", "20095", "B 2", "0001", "RETL", "DE",
     dt.date(2021, 1, 1), False, _ts(20)),
    ("0000000100", "Acme", None, "DE", "01", "Munich", "80331", "C 3", "0001", "RETL", "DE",
     dt.date(2020, 9, 1), False, _ts(300)),
    ("0000000100", "Acme", None, "DE", "01", "Hamburg", "20095", "B 2b", "0001", "RETL", "DE",
     dt.date(2021, 1, 1), False, _ts(320)),
    ("0000000200", "Beta", None, "us", "02", "Austin", "73301", "D 4", "0002", "MANU", "EN",
     dt.date(2022, 1, 1), None, _ts(5)),
    ("0000000300", "Gamma", None, "FR", None, None, None, None, "0003", None, "FR",
     dt.date(2022, 2, 1), False, _ts(6)),
]


def _history(spark, tmp_path, name, bounds):
    from starforge.sources.raw import RAW_SCHEMAS
    kna1 = spark.createDataFrame(CUSTOMERS, RAW_SCHEMAS["kna1"])
    store = KeyedStore(spark, str(tmp_path / name), 4)
    for b in bounds:
        incremental.load_customer_increment(kna1, store, b)
    return sorted(tuple(r) for r in incremental.customer_history(store).collect())


def test_customer_history_independent_of_batches(spark, tmp_path):
    one = _history(spark, tmp_path, "one", [_ts(400)])
    many = _history(spark, tmp_path, "many", [_ts(d) for d in (0, 5, 10, 20, 300, 310)] + [_ts(400)])
    assert one == many
    acme = [r for r in one if r[0] == "0000000100"]
    assert [(r[1], r[2], r[3], r[4], r[9]) for r in acme] == [
        (1, dt.date(2020, 1, 1), dt.date(2020, 8, 31), False, "Berlin"),
        (2, dt.date(2020, 9, 1), dt.date(2020, 12, 31), False, "Munich"),
        (3, dt.date(2021, 1, 1), dt.date(9999, 12, 31), True, "Hamburg"),
    ]
    assert acme[2][11] == "B 2b"  # the same-day correction replaced the earlier load
    assert {r[0] for r in one} == {"0000000100", "0000000300"}  # NULL-blocked row left out


def test_sales_load_writes_only_new_rows(spark, tmp_path):
    store, _ = _load(spark, tmp_path, "w", [_ts(50)])
    stored = store.current().parts()
    vbak, vbap = _frames(spark)
    incremental.load_sales_increment(vbak, vbap, store, _ts(400))
    added = [f"{store.root}/{part}" for part in store.current().parts() - stored]
    assert stored < store.current().parts()
    assert sum(spark.read.parquet(part).count() for part in added) == sum(r[-1] > _ts(50) for r in HEADERS + ITEMS)


def test_sales_load_drops_superseded_rows(spark, tmp_path, monkeypatch):
    _, full = _load(spark, tmp_path, "full", [_ts(400)])
    monkeypatch.setattr(incremental, "MERGED_AFTER", 2)
    store, merged = _load(spark, tmp_path, "merged", [_ts(d) for d in (0, 1, 30, 41, 60, 89, 90, 400)], buckets=1)
    assert merged == full
    assert max(len(parts) for table in store.current().tables.values() for parts in table.values()) <= 2
