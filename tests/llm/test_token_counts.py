"""Counts kept through random edits equal those of the edited text."""

import os
import random

import pytest

from starforge.llm import token_counts


@pytest.fixture
def encoding():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR names no tokenizer files")
    return token_counts.load_encoding(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))


def test_random_edits(monkeypatch, encoding):
    monkeypatch.setattr(token_counts, "LEAF_CHARS", 16)
    rng = random.Random(3)
    parts = ["a", " ", "  ", "\n", "it's", "12", "!?", "über", "x" * 30, " the ", "'", "'l", "l", "\t \n", "e.", "_.", "\x1c", "日本。"]
    for _ in range(3000):
        counted = token_counts.CountedText("".join(rng.choices(parts, k=rng.randint(0, 60))), encoding)
        for _ in range(3):
            start = rng.randint(0, len(counted.text))
            counted.edit(start, start + rng.randint(0, 9), "".join(rng.choices(parts, k=rng.randint(0, 4))))
            assert counted.tokens == len(encoding.encode_ordinary(counted.text))


def test_only_the_surroundings_of_an_edit_are_encoded(encoding):
    counted = token_counts.CountedText("some words, then more. " * 20_000, encoding)
    for place in (0, 200_000, len(counted.text)):
        before = counted.encoded_chars
        counted.edit(place, place, "new ")
        assert counted.encoded_chars - before < 4 * token_counts.LEAF_CHARS
    before = counted.encoded_chars
    counted.edit(1000, 1000, "a longer passage " * 1000)
    assert counted.encoded_chars - before < 18_000
    assert counted.tokens == len(encoding.encode_ordinary(counted.text))


def test_revisions_of_odd_rows(spark, encoding):
    long_text = "no cut here" + "y" * 5000 + " end. " * 5000
    rows = [
        (1, "one two three", [(4, 7, "2"), None, (None, None, None)], "x"),
        (1, "one two three", [(4, 7, "2"), None, (None, None, None)], "x"),
        (2, None, [(5, 9, "beyond the end")], "x"),
        (None, "", None, None),
        (3, long_text, [(20, 5020, None)], "x"),
    ]
    schema = "doc_id long, text string, edits array<struct<start: int, end: int, replacement: string>>, tokens string"
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    found = token_counts.count_revisions(spark.createDataFrame(rows, schema), path).collect()

    def size(text):
        return len(encoding.encode_ordinary(text))

    expected = [
        (1, size("one two three"), size("one 2 three"), 13),
        (1, size("one two three"), size("one 2 three"), 13),
        (2, 0, size("beyond the end"), 0),
        (None, 0, 0, 0),
        (3, size(long_text), size(long_text[:20] + long_text[5020:]), len(long_text)),
    ]
    assert sorted((tuple(row)[:4] for row in found), key=str) == sorted(expected, key=str)
    assert token_counts.count_revisions(spark.createDataFrame([], schema), path).count() == 0
