"""Fragments encoded on their own give the ids of the whole text, and decode to it."""

import os
import random

import numpy as np
import pyarrow as pa
import pytest

from starforge.llm import byte_pair_codec, fragments


@pytest.fixture(scope="module")
def tokenizer_file() -> str:
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR names no tokenizer files")
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def made_up_texts(count: int) -> list[str | None]:
    """Texts from parts that are hard to split: contractions, kinds of white space, scripts, special tokens."""
    rng = random.Random(7)
    parts = ["a", " ", "  ", "\n", "it's", "12", "!?", "über", "x" * 30, " the ", "'", "'ll", "\t \n", "\r\n", "\0",
             "<|endoftext|>", "<|endo", "|>", "’s", "—", " ", " ", "　", "\u0085", "\x1c",
             "漢字", "かな", "€'s", "\U0001f642", ".'s", "Привет "]
    return [None, ""] + ["".join(rng.choices(parts, k=rng.randint(0, 40))) for _ in range(count)]


def test_ids_equal_a_whole_encoding(tokenizer_file):
    codec = byte_pair_codec.BytePairCodec(tokenizer_file)
    texts = made_up_texts(5000)
    ids = codec.encode(pa.array(texts))
    whole = codec.tokenizer.encode_batch([t or "" for t in texts], add_special_tokens=False)
    assert ids.to_pylist() == [e.ids for e in whole]
    assert codec.decode(ids).to_pylist() == [t or "" for t in texts]


def test_unrelated_ids_decode_like_the_library(tokenizer_file):
    codec = byte_pair_codec.BytePairCodec(tokenizer_file)
    rng = random.Random(2)
    lists = [[rng.randrange(codec.tokenizer.get_vocab_size() + 9) for _ in range(9)] for _ in range(500)] + [[], None]
    expected = [codec.tokenizer.decode(ids or [], skip_special_tokens=False) for ids in lists]
    assert codec.decode(pa.array(lists, pa.list_(pa.int32()))).to_pylist() == expected


def test_documents_round_trip(spark, tokenizer_file):
    texts = [*made_up_texts(40), "word " * 300_000, "again", "again"]
    rows = [(i if i else None, t, 1) for i, t in enumerate(texts)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, ids int")
    decoded = byte_pair_codec.decode_ids(byte_pair_codec.encode_texts(documents, tokenizer_file), tokenizer_file)
    assert sorted((r.doc_id or 0, r.text) for r in decoded.collect()) == [(i, t or "") for i, t in enumerate(texts)]
    assert byte_pair_codec.encode_texts(documents.limit(0), tokenizer_file).count() == 0


def test_runs_are_gathered_in_steps(monkeypatch):
    monkeypatch.setattr(fragments, "GATHERED", 4)
    rng = np.random.default_rng(0)
    values = np.arange(100)
    for count in range(12):
        starts, sizes = rng.integers(0, 90, count), rng.integers(0, 10, count)
        expected = [v for a, n in zip(starts, sizes) for v in values[a:a + n]]
        assert fragments.gather_runs(values, starts, sizes).tolist() == expected
