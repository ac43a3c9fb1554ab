"""Stored stock days equal full sums, whatever order movements and days arrive in."""

import datetime as dt
import random
from decimal import Decimal

import pytest

from compare import normalize
from starforge.operators.keyed_tables import KeyedStore
from starforge.plans.stock_snapshots import keep_stock_days, stock_days
from starforge.sources.raw import RAW_SCHEMAS

START = dt.date(2024, 1, 1)


def day(n: int) -> dt.date:
    return START + dt.timedelta(days=n)


def made_up_movements(rng: random.Random) -> list[tuple]:
    """Postings loaded on four days in any relation to their posting dates, with repeats and NULLs."""
    rows = [(str(n), "2024", "0001", "101", f"M{rng.randint(1, 4)}", "1000", rng.choice([None, "1"]),
             day(rng.randint(0, 30)), rng.choice("SSHh"), Decimal(rng.randint(1, 9)), rng.choice([None, Decimal(3)]),
             "EUR", dt.datetime(2024, 1, rng.choice([5, 12, 20, 31]))) for n in range(60)]
    return rows + rows[:9]


def full_sums(rows: list[tuple], days: list[dt.date]):
    out = {}
    for r in set(rows):
        for d in days:
            if r[8] in "SH" and r[7] <= d:
                sign = 1 if r[8] == "S" else -1
                key = (*r[4:7], d)
                q, v, last = out.get(key, (0, 0, START))
                out[key] = (q + sign * r[9], v + sign * (r[10] or 0), max(last, r[7]))
    return normalize(k + v for k, v in out.items())


@pytest.mark.parametrize("seed", [1, 2])
def test_days_equal_full_sums(spark, tmp_path, seed):
    rng = random.Random(seed)
    rows = made_up_movements(rng)
    mseg = spark.createDataFrame(rows, RAW_SCHEMAS["mseg"])
    store = KeyedStore(spark, str(tmp_path), 3)
    stored = []
    # Days are added in and out of order, one load adds none, and one takes in nothing new.
    for load, new in ((5, [10]), (12, [3, 20]), (20, []), (25, [15]), (31, [30])):
        loaded = dt.datetime(2024, 1, load)
        keep_stock_days(mseg, store, loaded, map(day, new))
        stored += map(day, new)
        known = [r for r in rows if r[-1] <= loaded]
        assert normalize(tuple(r) for r in stock_days(store).collect()) == full_sums(known, stored)
