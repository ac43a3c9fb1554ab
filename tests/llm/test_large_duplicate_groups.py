"""Large groups of texts that are all about as similar as the limit, against a comparison of all pairs."""

import random

import numpy as np
import pytest

from starforge.llm import near_dedup


def components(sets: dict) -> dict:
    """The least id that each text reaches over links of at least 80 % similarity."""
    group = {i: i for i in sets}

    def root(i):
        while group[i] != i:
            i = group[i]
        return i

    ids = sorted(sets)
    for n, a in enumerate(ids):
        for b in ids[n + 1:]:
            if 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                low, high = sorted((root(a), root(b)))
                group[high] = low
    return {i: root(i) for i in ids}


@pytest.mark.parametrize("block_members", [400, 25])
def test_group_at_the_limit(spark, monkeypatch, block_members):
    monkeypatch.setattr(near_dedup, "BLOCK_MEMBERS", block_members)
    rng = random.Random(8)
    base = [f"w{n}" for n in range(300)]
    texts = {}
    for i in range(150):
        words = list(base)
        for place in rng.sample(range(300), rng.choice([4, 5, 5, 6, 6])):
            words[place] = f"x{rng.random()}"
        texts[i] = " ".join(words)
    sets = {i: {tuple(t.split()[k:k + 4]) for k in range(297)} for i, t in texts.items()}
    expected = components(sets)
    assert 20 < len(set(expected.values())) < 140
    frame = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    found = {r.doc_id: r.component_id for r in near_dedup.near_duplicates(frame, shingle_words=4).collect()}
    assert found == expected


def test_shared_counts(monkeypatch):
    monkeypatch.setattr(near_dedup, "COUNTED_SHINGLES", 7)
    rng = np.random.default_rng(1)
    sets = [np.unique(rng.integers(0, 60, rng.integers(1, 50))).astype(np.uint64) for _ in range(20)]
    expected = [[len(np.intersect1d(a, b)) for b in sets] for a in sets]
    found = near_dedup.shared_counts(sets)
    assert all(found[i, j] == expected[i][j] for i in range(20) for j in range(20) if i != j)
