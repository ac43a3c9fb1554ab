"""Byte-pair encoding by forced boundaries, and decoding.

Two neighbouring bytes that no token of the vocabulary holds side by side can't end up in one
token, so the text can be cut between them. Fragments are encoded on their own and their ids
put together again; most texts repeat few fragments, so each distinct one is encoded once per
process. A cut must not change how the tokenizer splits text into words either: it never follows
white space, whose split depends on what comes next, nor stands before an apostrophe that could
then start a contraction.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from functools import cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from starforge.llm.fragments import gather_runs, number_fragments, text_bytes, text_slices

# Distinct fragments whose ids a process remembers.
MOST_REMEMBERED = 200_000
# Texts are worked on in slices of about this size, so that the arrays beside them stay small.
SLICE_BYTES = 1 << 20


def _token_bytes(tokenizer: Tokenizer) -> list[bytes]:
    """The bytes of each token by id. Byte-level vocabularies write each byte as one printable character."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = sorted(set(range(256)) - set(printable))
    byte_of = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}
    added = tokenizer.get_added_tokens_decoder()
    vocabulary = tokenizer.get_vocab(with_added_tokens=True)
    out = [b""] * (max(vocabulary.values()) + 1)
    for token, number in vocabulary.items():
        out[number] = token.encode() if number in added else bytes(byte_of[c] for c in token)
    return out


class BytePairCodec:
    """Encodes and decodes columns of texts with a byte-level BPE tokenizer.

    The tokenizer must split text at words in the byte-level way, without normalizing it or adding
    a space before it; others raise a ValueError.
    """

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark runs one task per core already
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        parts = json.loads(self.tokenizer.to_str())
        splitter = parts["pre_tokenizer"] or {}
        if (parts["normalizer"] or splitter.get("type") != "ByteLevel" or splitter["add_prefix_space"]
                or not splitter.get("use_regex", True)):
            raise ValueError("only byte-level tokenizers without normalizer and added space can be cut at byte pairs")
        tokens = _token_bytes(self.tokenizer)
        self.token_data = np.frombuffer(b"".join(tokens), dtype=np.uint8)
        # One more, empty entry stands for ids outside the vocabulary.
        self.token_sizes = np.array([*map(len, tokens), 0], dtype=np.int64)
        self.token_starts = np.cumsum(self.token_sizes) - self.token_sizes
        self.forced = self._forced_boundaries(tokens)
        self.remembered: dict[bytes, list[int]] = {}

    @staticmethod
    def _forced_boundaries(tokens: list[bytes]) -> np.ndarray:
        """For each pair of bytes, by 256 * first + second, whether text is always cut between them."""
        forced = np.ones((256, 256), dtype=bool)
        for token in tokens:
            pair = np.frombuffer(token, dtype=np.uint8)
            forced[pair[:-1], pair[1:]] = False
        forced[:, 0x80:0xC0] = False  # inside a character
        forced[:0x21] = False  # after white space
        letters = np.array([chr(b).isalnum() and b < 128 for b in range(256)])
        forced[~letters, ord("'")] = False
        return forced.ravel()

    def boundaries(self, data: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Where the fragments of all texts start, and the end."""
        pairs = data[:-1].astype(np.uint16) << 8 | data[1:]
        cuts = np.flatnonzero(self.forced[pairs]) + 1
        # White space beyond ASCII: U+0085 and U+00A0, and the blocks that hold all others.
        wide = cuts[data[cuts - 1] >= 0x80]
        before, lead = data[wide - 2], data[np.maximum(wide - 3, 0)]
        blank = ((before == 0xC2) | ((lead == 0xE1) & (before == 0x9A)) | ((lead == 0xE2) & (before <= 0x81))
                 | ((lead == 0xE3) & (before == 0x80)))
        cut = np.zeros(len(data) + 1, dtype=bool)
        cut[cuts] = True
        cut[wide[blank]] = False
        cut[starts] = True
        return np.flatnonzero(cut)

    def _ids_of(self, fragments: list[bytes]) -> list[list[int]]:
        if len(self.remembered) > MOST_REMEMBERED:
            self.remembered.clear()
        new = [f for f in fragments if f not in self.remembered]
        encoded = self.tokenizer.encode_batch_fast([f.decode() for f in new], add_special_tokens=False)
        self.remembered.update(zip(new, (e.ids for e in encoded), strict=True))
        return [self.remembered[f] for f in fragments]

    def encode(self, texts: pa.Array) -> pa.Array:
        """The token ids of each text."""
        data, starts = text_bytes(texts)
        bounds = self.boundaries(data, starts)
        numbers, distinct = number_fragments(data, bounds)
        ids = self._ids_of(distinct.to_pylist())
        sizes = np.fromiter(map(len, ids), dtype=np.int64, count=len(ids))
        flat = np.fromiter(chain.from_iterable(ids), dtype=np.int32)
        tokens = gather_runs(flat, (np.cumsum(sizes) - sizes)[numbers], sizes[numbers])
        ends = np.concatenate(([0], np.cumsum(sizes[numbers])))
        return pa.ListArray.from_arrays(ends[np.searchsorted(bounds, starts)].astype(np.int32), pa.array(tokens))

    def decode(self, ids: pa.Array) -> pa.Array:
        """The text of each list of ids. Ids outside the vocabulary are left out; broken characters become U+FFFD."""
        sizes = ids.value_lengths().fill_null(0).to_numpy()
        numbers = ids.flatten().fill_null(-1).to_numpy()
        numbers = np.where((numbers < 0) | (numbers >= len(self.token_sizes)), len(self.token_sizes) - 1, numbers)
        data = gather_runs(self.token_data, self.token_starts[numbers], self.token_sizes[numbers])
        ends = np.concatenate(([0], np.cumsum(self.token_sizes[numbers])))[np.concatenate(([0], np.cumsum(sizes)))]
        texts = pa.LargeBinaryArray.from_buffers(
            pa.large_binary(), len(ids), [None, pa.py_buffer(ends.astype(np.int64)), pa.py_buffer(data)])
        try:
            return texts.cast(pa.large_string()).cast(pa.string())
        except pa.ArrowInvalid:
            return pa.array([t.decode(errors="replace") for t in texts.to_pylist()], pa.string())


@cache
def _codec(name: str) -> BytePairCodec:
    return BytePairCodec(SparkFiles.get(name))


def _share(documents: DataFrame, tokenizer_file: str) -> str:
    documents.sparkSession.sparkContext.addFile(tokenizer_file)
    return os.path.basename(tokenizer_file)


def encode_texts(documents: DataFrame, tokenizer_file: str) -> DataFrame:
    """One row per document: doc_id and ids, the token ids of its whole text.

    The ids are those of the tokenizers library without the special tokens it would add around a
    text; the names of special tokens inside a text become those tokens, as there. Takes
    ``doc_id`` of any type and ``text``; other columns are ignored, so their names can't clash. NULL
    and empty texts have no ids, repeated rows get a result each, an empty table gives an
    empty one, and a very long text is encoded whole. ``tokenizer_file`` lies on the driver; Spark
    sends it to the executors.
    """
    name = _share(documents, tokenizer_file)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(name)
        for part in text_slices(batches, SLICE_BYTES):
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), codec.encode(part.column("text"))],
                                             names=["doc_id", "ids"])

    id_type = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(encode, f"doc_id {id_type}, ids array<int>")


def decode_ids(encoded: DataFrame, tokenizer_file: str) -> DataFrame:
    """One row per row: doc_id, ids and text, the text that the ids stand for.

    Takes ``doc_id`` and ``ids``; other columns are ignored. NULL and empty lists give an empty text, ids
    outside the vocabulary are left out.
    """
    name = _share(encoded, tokenizer_file)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(name)
        for batch in batches:
            rows = max(1, SLICE_BYTES // 4 * len(batch) // max(len(batch.column("ids").flatten()), 1))
            for start in range(0, len(batch), rows):
                part = batch.slice(start, rows)
                yield pa.RecordBatch.from_arrays([*part.select(["doc_id", "ids"]).columns, codec.decode(part.column("ids"))],
                                                 names=["doc_id", "ids", "text"])

    id_type = encoded.schema["doc_id"].dataType.simpleString()
    return encoded.select("doc_id", "ids").mapInArrow(decode, f"doc_id {id_type}, ids array<int>, text string")
