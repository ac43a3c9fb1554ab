"""Connected components of links, and the rounds that they take."""

import random

from starforge.llm import components


def found(spark, links: list[tuple[int, int]]) -> dict[int, int]:
    rows = components.connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    assert len(rows) == len({r.node for r in rows})
    return {r.node: r.component for r in rows}


def test_chains_trees_and_loops(spark):
    chain = [(i, i + 1) for i in range(20)]
    tree = [(100 + i, 100 + i // 2) for i in range(1, 16)]
    loop = [(200 + i, 200 + (i + 1) % 5) for i in range(5)]
    links = chain + tree + loop + chain[:3] + [(300, 300)]
    random.Random(3).shuffle(links)
    assert found(spark, links) == {i: 0 for i in range(21)} | {100 + i: 100 for i in range(16)} | {200 + i: 200 for i in range(5)}


def test_stars_take_no_rounds(spark, monkeypatch):
    rounds = []
    step = components._to_least
    monkeypatch.setattr(components, "_to_least", lambda edges: rounds.append(1) or step(edges))
    assert found(spark, [(1, 5), (6, 1), (1, 7), (2, 9)]) == {1: 1, 5: 1, 6: 1, 7: 1, 2: 2, 9: 2}
    assert not rounds
    assert found(spark, [(1, 5), (5, 6)]) == {1: 1, 5: 1, 6: 1}
    assert rounds
