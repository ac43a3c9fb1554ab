"""Token counts that follow edits without encoding a text again.

A text is cut into leaves of whole pre-tokens, and a segment tree keeps the tokens
and characters below each node. An edit finds its place by the character sums, encodes
the leaves that it touches or whose edges it may change, and updates the sums above them.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterator
from functools import cache

import pyarrow as pa
import tiktoken
from pyspark import SparkFiles
from pyspark.sql import DataFrame

# The split pattern that belongs to the rank file.
PRE_TOKENS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# No pre-token goes on from the first of these characters to the second, and none before them depends on what follows.
SAFE_CUT = re.compile(r"\S(?=[ \n])|[^\W_](?=[.,;:!?\u3001\u3002\uff0c])")
LEAF_CHARS = 256
# A leaf that edits have made this many times longer is cut again.
MOST_GROWTH = 4


@cache
def load_encoding(path: str) -> tiktoken.Encoding:
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("ranks", pat_str=PRE_TOKENS, mergeable_ranks=ranks, special_tokens={})


class CountedText:
    """A text with a segment tree over its leaves; ``encoded_chars`` tells how much was encoded so far."""

    def __init__(self, text: str, encoding: tiktoken.Encoding):
        self.text, self.encoding, self.encoded_chars = text, encoding, 0
        self._build(self._leaves(0, len(text), LEAF_CHARS))

    @property
    def tokens(self) -> int:
        return self.tree[1][0]

    def _build(self, leaves: list[tuple[int, int]]) -> None:
        """Sums from the leaves up: node ``i`` has the children ``2 * i`` and ``2 * i + 1``."""
        self.width = 1 << max(len(leaves) - 1, 0).bit_length()
        self.tree = [(0, 0)] * self.width + leaves + [(0, 0)] * (self.width - len(leaves))
        for node in range(self.width - 1, 0, -1):
            self._add_up(node)

    def _add_up(self, node: int) -> None:
        (tokens, chars), (more_tokens, more_chars) = self.tree[2 * node:2 * node + 2]
        self.tree[node] = tokens + more_tokens, chars + more_chars

    def _leaves(self, start: int, end: int, size: int) -> list[tuple[int, int]]:
        """Leaves (tokens, characters) of at least ``size`` characters; the last one may be shorter."""
        self.encoded_chars += end - start
        leaves = []
        while start < end:
            cut = SAFE_CUT.search(self.text, start + size - 1, end)
            stop = cut.end() if cut else end
            leaves.append((len(self.encoding.encode_ordinary(self.text[start:stop])), stop - start))
            start = stop
        return leaves

    def _leaf_at(self, char: int) -> tuple[int, int]:
        """The leaf that holds a character, and where the leaf starts."""
        node, start = 1, 0
        while node < self.width:
            node *= 2
            if char >= start + self.tree[node][1]:
                start += self.tree[node][1]
                node += 1
        return node - self.width, start

    def edit(self, start: int, end: int, replacement: str) -> None:
        """Replace the characters from ``start`` to ``end`` and update the counts."""
        start = min(max(start, 0), len(self.text))
        end = min(max(end, start), len(self.text))
        # A cut is safe by the characters on both sides, so the ones next to the edit count as touched.
        first, begin = self._leaf_at(max(start - 1, 0))
        last, stop = self._leaf_at(max(min(end, len(self.text) - 1), 0))
        stop += self.tree[self.width + last][1] + len(replacement) - (end - start)
        self.text = self.text[:start] + replacement + self.text[end:]

        places = last - first + 1
        size = max(LEAF_CHARS, -(-(stop - begin) // places))
        leaves = self._leaves(begin, stop, size if size <= MOST_GROWTH * LEAF_CHARS else LEAF_CHARS)
        if len(leaves) > places:  # only the sums are made anew, no other leaf is encoded
            kept = self.tree[self.width:]
            self._build([leaf for leaf in kept[:first] + leaves + kept[last + 1:] if leaf[1]])
            return
        self.tree[self.width + first:self.width + last + 1] = leaves + [(0, 0)] * (places - len(leaves))
        low, high = (self.width + first) // 2, (self.width + last) // 2
        while low:
            for node in range(low, high + 1):
                self._add_up(node)
            low, high = low // 2, high // 2


def count_revisions(documents: DataFrame, ranks_file: str) -> DataFrame:
    """One row per document: doc_id, tokens, revised_tokens, n_chars and encoded_again (characters).

    Takes (doc_id, text, edits), where edits is an array of (start, end, replacement) in
    characters, applied in order, each to the text the last one left; other columns are
    ignored. Positions outside the text are moved to its ends. NULL texts count as empty,
    NULL edits and replacements as none. Repeated rows each get their result; an empty
    table gives an empty one. ``ranks_file`` is a .tiktoken file on the driver; Spark
    sends it to the executors.
    """
    spark = documents.sparkSession
    spark.sparkContext.addFile(ranks_file)
    name = os.path.basename(ranks_file)
    id_type = documents.schema["doc_id"].dataType.simpleString()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = load_encoding(SparkFiles.get(name))
        for batch in batches:
            rows = []
            for text, edits in zip(batch.column("text"), batch.column("edits"), strict=True):
                counted = CountedText(text.as_py() or "", encoding)
                before, size, encoded = counted.tokens, len(counted.text), counted.encoded_chars
                for edit in edits.as_py() or []:
                    if edit is not None:
                        counted.edit(edit["start"] or 0, edit["end"] or 0, edit["replacement"] or "")
                rows.append((before, counted.tokens, size, counted.encoded_chars - encoded))
            if rows:
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id"), *(pa.array(c, pa.int64()) for c in zip(*rows))],
                    names=["doc_id", "tokens", "revised_tokens", "n_chars", "encoded_again"])

    return documents.select("doc_id", "text", "edits").mapInArrow(
        count, f"doc_id {id_type}, tokens long, revised_tokens long, n_chars long, encoded_again long")
