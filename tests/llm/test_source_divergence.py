"""Distances between sources and their telling words, against a comparison of every pair word by word."""

import random
import re
from collections import Counter, defaultdict

import numpy as np

from starforge.llm import source_divergence

TERM = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")
CAPITALS = {c: c + 32 for c in range(65, 91)}


def distance(p: int, q: int) -> int:
    return (p - q) ** 2 // (p + q)


def compared_word_by_word(rows, least_documents: int) -> set:
    counts, documents = defaultdict(Counter), defaultdict(Counter)
    for text, lang, source in rows:
        terms = [t.translate(CAPITALS) for t in TERM.findall(text or "")]
        counts[lang or "", source or ""].update(terms)
        documents[lang or ""].update(set(terms))
    out = set()
    for (lang, source), own in counts.items():
        kept = [t for t, n in documents[lang].items() if n >= least_documents]

        def shares(group):
            total = sum(group[t] for t in kept)
            return {t: 1 + 10 ** 9 * (group[t] + 2) // (total + 2 * len(kept)) for t in kept}

        mine = shares(own)
        whole = shares(sum((c for (x, _), c in counts.items() if x == lang), Counter()))
        peers = {s: shares(c) for (x, s), c in counts.items() if x == lang and s != source}
        pairs = [(-sum(distance(mine[t], other[t]) for t in kept), s.encode()) for s, other in peers.items()]
        terms = [(-distance(mine[t], whole[t]), t.encode()) for t in kept if own[t] and mine[t] > whole[t]]
        for part, found in (("pair", sorted(pairs)), ("term", sorted(terms)[:10])):
            out |= {(lang, source, part, item.decode(), -v, rank) for rank, (v, item) in enumerate(found, 1)}
    return out


def test_equals_a_comparison_word_by_word(spark, monkeypatch):
    monkeypatch.setattr(source_divergence, "BLOCK_POSTINGS", 20)
    rng = random.Random(4)
    words = ["The", "the", "Über", "x-ray", "a1b", "漢字", "zz", *("w" + chr(97 + i) for i in range(20))]
    rows = [(" ".join(rng.choices(words[:rng.randint(2, 27)], k=rng.randint(0, 30))), rng.choice(["en", "de", None]),
             rng.choice(["a", "b", "B", None, ""])) for _ in range(150)]
    # A text without words, one that is missing, a source that only they have, a language without common words.
    rows += [("1 2 3", "en", "numbers"), (None, "en", "missing"), ("only here", "fr", "a"), ("", "fr", "b"),
             ("the " * 50_000, "de", "a")] + [("same text", "en", "a")] * 12
    documents = spark.createDataFrame([(*r, 5) for r in rows], "text string, lang string, source string, value int")
    found = source_divergence.audit_sources(documents, least_documents=10)
    assert {tuple(r) for r in found.collect()} == compared_word_by_word(rows, 10)


def test_rows_accumulate_in_small_steps(monkeypatch):
    monkeypatch.setattr(source_divergence, "HELD_PAIRS", 3)
    terms, sources = 6, 4
    share = np.arange(100, 100 + terms * sources)
    rows = dict(source_divergence._scatter_rows(np.repeat(np.arange(terms), sources), np.tile(np.arange(sources), terms),
                                                share, np.full(len(share), 9), np.full(sources, 9)))
    for a in range(sources):
        for b in range(a):
            both = sum(distance(int(share[t * sources + a]), int(share[t * sources + b])) for t in range(terms))
            assert rows[a][b] + rows[b][a] == both


def test_empty_table(spark):
    documents = spark.createDataFrame([], "text string, lang string, source string")
    assert source_divergence.audit_sources(documents).count() == 0
