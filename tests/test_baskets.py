"""Pairs of materials against a count over all pairs, also with one order that holds every material."""

import random
from collections import Counter
from itertools import combinations

import pytest

from starforge.plans.baskets import products_bought_together


@pytest.mark.parametrize("block_materials", [1000, 7])
def test_pairs_equal_a_count_of_all(spark, block_materials):
    rng = random.Random(3)
    materials = [f"M{n:02}" for n in range(60)]
    baskets = {f"o{n}": rng.choices(materials[:rng.randint(1, 60)], k=rng.randint(1, 6)) for n in range(80)}
    baskets["everything"] = materials
    baskets["unknown only"] = [None]
    rows = [(order, m) for order, chosen in baskets.items() for m in [*chosen, chosen[0], None]]
    sales = spark.createDataFrame(rows, "sales_order_id string, material_id string")
    sets = [set(chosen) - {None} for chosen in baskets.values()]
    alone = Counter(m for s in sets for m in s)
    pairs = Counter(pair for s in sets for pair in combinations(sorted(s), 2))
    number = sum(map(bool, sets))
    found = products_bought_together(sales, block_materials).collect()
    assert len(found) == len(pairs) == 60 * 59 // 2
    for row in found:
        a, b, together = alone[row.material_a], alone[row.material_b], pairs[row.material_a, row.material_b]
        assert tuple(row)[2:5] == (together, a, b)
        assert tuple(row)[5:] == pytest.approx((together / number, together / a, together / b, together * number / a / b))


def test_orders_without_materials(spark):
    sales = spark.createDataFrame([("1", None), ("2", "M1")], "sales_order_id string, material_id string")
    assert products_bought_together(sales).count() == 0
