"""Loads and streams that are stopped at any write and run again end with the tables of an undisturbed run."""

import datetime as dt
from decimal import Decimal

import pytest

from compare import normalize
from starforge.operators.keyed_tables import KeyedStore
from starforge.plans import incremental
from starforge.sources.raw import RAW_SCHEMAS, source_stream
from starforge.streaming import movements as ms
from starforge.streaming import sales as ss

T0 = dt.datetime(2024, 3, 1, 6)
T1 = T0 + dt.timedelta(days=30)
MARCH_1, MARCH_9 = dt.date(2024, 3, 1), dt.date(2024, 3, 9)


class Stopped(Exception):
    pass


class StoppingStore(KeyedStore):
    """A store whose process dies at its ``stop``-th write, before or right after doing it."""

    def __init__(self, *args, stop: int, after: bool):
        super().__init__(*args)
        self.left, self.after = stop, after

    def _do(self, write, *args):
        self.left -= 1
        if self.left == 0 and not self.after:
            raise Stopped("Stopped")
        write(*args)
        if self.left == 0:
            raise Stopped("Stopped")

    def _write_rows(self, *args):
        self._do(super()._write_rows, *args)

    def _write_text(self, *args):
        self._do(super()._write_text, *args)

    def _rename(self, *args):
        self._do(super()._rename, *args)


def header(order, kind, day, loaded):
    return (order, kind, "1000", "10", "10", "0000000100", day, None, "A", loaded)


def item(order, value, loaded, number="000010"):
    return (order, number, "M1", "x", Decimal("1.000"), "EA", value and Decimal(value), "EUR", "1000", None, loaded)


# Made-up documents. The second load moves an order to another day, turns one into a return,
# changes a value and brings a line late.
HEADERS = [[header("1", "OR", MARCH_1, T0), header("2", "OR", MARCH_1, T0), header("3", "OR", MARCH_9, T0)],
           [header("1", "OR", MARCH_9, T1), header("2", "ZRE", MARCH_1, T1)]]
ITEMS = [[item("1", "10.00", T0), item("2", "5.00", T0), item("3", None, T0)],
         [item("1", "12.00", T1), item("3", "7.00", T1, "000020")]]
CUSTOMERS = [[("1", "Acme", None, "DE", "01", city, "10115", "A 1", "0001", "RETL", "DE", day, False, loaded)]
             for city, day, loaded in (("Berlin", MARCH_1, T0), ("Bonn", MARCH_9, T1))]
MOVEMENTS = [[(n, "2024", "0001", "101", m, "1000", place, MARCH_1, "S", Decimal("2.000"), Decimal("8.00"), "EUR", t)
              for n, m, place, t in rows]
             for rows in ([("1", "M1", None, T0), ("1", "M1", None, T0), ("2", "M2", "1", T0)],
                          [("1", "M1", None, T0), ("3", "M1", None, T1), ("4", "M3", "1", T1)])]


class SalesLoad:
    def __init__(self, spark, folder):
        self.vbak = spark.createDataFrame(sum(HEADERS, []), RAW_SCHEMAS["vbak"])
        self.vbap = spark.createDataFrame(sum(ITEMS, []), RAW_SCHEMAS["vbap"])

    def run(self, store, part):
        incremental.load_sales_increment(self.vbak, self.vbap, store, (T0, T1)[part])

    result = staticmethod(incremental.sales_lines)


class CustomerLoad:
    def __init__(self, spark, folder):
        self.kna1 = spark.createDataFrame(sum(CUSTOMERS, []), RAW_SCHEMAS["kna1"])

    def run(self, store, part):
        incremental.load_customer_increment(self.kna1, store, (T0, T1)[part])

    result = staticmethod(incremental.customer_history)


class Stream:
    """Lands the files of a part once and runs the query over what is new."""

    extracts: dict

    def __init__(self, spark, folder):
        self.spark, self.folder, self.landed = spark, folder, 0

    def source(self, name):
        return source_stream(self.spark, f"{self.folder}/landing", name)

    def run(self, store, part):
        if part == self.landed:
            for name, parts in self.extracts.items():
                self.spark.createDataFrame(parts[part], RAW_SCHEMAS[name]).coalesce(1).write.mode("append").parquet(
                    f"{self.folder}/landing/{name}.parquet")
            self.landed += 1
        self.start(store, f"{self.folder}/checkpoint").awaitTermination()


class RevenueStream(Stream):
    extracts = {"vbak": HEADERS, "vbap": ITEMS}
    result = staticmethod(ss.daily_revenue)

    def start(self, store, checkpoint):
        return ss.daily_revenue_stream(self.source("vbak"), self.source("vbap"), store, checkpoint)


class BalanceStream(Stream):
    extracts = {"mseg": MOVEMENTS}
    result = staticmethod(ms.stock_balances)

    def start(self, store, checkpoint):
        return ms.stock_balance_stream(self.source("mseg"), store, checkpoint)


# Each load's writes in its second batch: the tables it changes, the version file and its renaming.
@pytest.mark.parametrize("load, writes", [(SalesLoad, 4), (CustomerLoad, 4), (RevenueStream, 5), (BalanceStream, 4)])
def test_stopped_at_each_write(spark, tmp_path, load, writes):
    def run(name, stop=0, after=False):
        folder = str(tmp_path / name)
        job = load(spark, folder)
        job.run(KeyedStore(spark, f"{folder}/store", 2), 0)
        first = normalize(tuple(r) for r in load.result(KeyedStore(spark, f"{folder}/store")).collect())
        if stop:
            with pytest.raises(Exception, match="Stopped"):
                job.run(StoppingStore(spark, f"{folder}/store", stop=stop, after=after), 1)
            if (stop, after) != (writes, True):
                stopped = normalize(tuple(r) for r in load.result(KeyedStore(spark, f"{folder}/store")).collect())
                assert stopped == first  # readers see nothing of an unfinished batch
        job.run(KeyedStore(spark, f"{folder}/store"), 1)
        store = KeyedStore(spark, f"{folder}/store")
        assert issubclass(load, Stream) == bool(store.current().stream)
        return first, normalize(tuple(r) for r in load.result(store).collect())

    first, expected = run("undisturbed")
    assert first != expected
    # Dying after a write is dying before the next one, but for the last.
    for stop, after in [*((n, False) for n in range(1, writes + 1)), (writes, True)]:
        assert run(f"{stop}-{after}", stop, after) == (first, expected)


def test_moved_order_counts_on_its_new_day_only(spark, tmp_path):
    job = RevenueStream(spark, str(tmp_path))
    store = KeyedStore(spark, str(tmp_path / "store"), 2)
    job.run(store, 0)
    with pytest.raises(Exception, match="Stopped"):
        job.run(StoppingStore(spark, store.root, stop=2, after=True), 1)  # the line table is written
    job.run(store, 1)
    assert [tuple(r) for r in ss.daily_revenue(store).collect()] == [(MARCH_9, "EUR", 3, 2, Decimal("19.00"))]


def test_second_writer_fails(spark, tmp_path):
    store = KeyedStore(spark, str(tmp_path), 2)
    rows = spark.range(5)
    changes = [store.change(), KeyedStore(spark, str(tmp_path), 2).change()]
    for change in changes:
        change.append("numbers", rows, ["id"])
    changes[0].commit()
    with pytest.raises(Exception, match="exist"):
        changes[1].commit()
    assert store.read("numbers", rows.schema).count() == 5


def test_superseded_files_go(spark, tmp_path):
    store = KeyedStore(spark, str(tmp_path), 2)
    for n in range(5):
        change = store.change()
        change.replace("numbers", spark.range(n + 1), ["id"], [0, 1])
        change.commit()
    assert len(list((tmp_path / "numbers").iterdir())) == 2
    change = store.change()
    change.replace("numbers", spark.range(0), ["id"], [0, 1])  # buckets can be emptied
    change.commit()
    assert store.read("numbers", spark.range(1).schema).count() == 0
