"""How differently the sources of a language use its words.

Every source is a row of a sparse matrix of word counts. Two rows are compared word by word: with
smoothed shares p and q in billionths, a word adds ``(p - q)^2 / (p + q)``, rounded down. Rows are
accumulated as in Gustavson's sparse matrix product: a source scatters its words through the index from
words to sources into one dense array with a cell per peer, so pairs of postings never become rows.

A word that a source lacks still has a smoothed share there. Each source is therefore compared with
its peers' empty shares first, and the words that both really have are corrected afterwards; words that
neither has add the same amount each, so they are only counted.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starforge.llm.fragments import number_fragments, text_bytes, text_slices
from starforge.llm.scratch import Scratch
from starforge.llm.text import text_or_empty

LEAST_DOCUMENTS = 10
MOST_TERMS_LISTED = 10
SCALE = 1_000_000_000
# Postings that one task compares, and pairs of postings that it holds at once.
BLOCK_POSTINGS = 50_000
HELD_PAIRS = 1 << 20

# A term is a run of ASCII letters and of characters beyond ASCII; only A-Z are lower-cased.
_LETTERS = np.array([b >= 0x80 or chr(b).isalpha() for b in range(256)])
_LOWER = np.array([b + 32 if 0x41 <= b <= 0x5A else b for b in range(256)], dtype=np.uint8)


def _numbered(column: pa.Array) -> tuple[np.ndarray, pa.Array]:
    coded = column.dictionary_encode()
    return coded.indices.to_numpy(zero_copy_only=False).astype(np.int64), coded.dictionary


def count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Occurrences and documents of each term by lang and source; each group also has a row with an empty term."""
    for part in text_slices(batches):
        data, starts = text_bytes(part.column("text"))
        inside = _LETTERS[data]
        begins = inside.copy()
        begins[1:] &= ~inside[:-1]
        firsts = starts[:-1][np.diff(starts) > 0]
        begins[firsts] = inside[firsts]
        terms, distinct = number_fragments(_LOWER[data[inside]],
                                           np.append(np.flatnonzero(begins[inside]), np.count_nonzero(inside)))
        row = np.searchsorted(starts, np.flatnonzero(begins), side="right") - 1
        lang, langs = _numbered(part.column("lang"))
        source, sources = _numbered(part.column("source"))
        group = lang * len(sources) + source
        in_row, occurrences = np.unique(row * len(distinct) + terms, return_counts=True)
        row, terms = np.divmod(in_row, max(len(distinct), 1))
        in_group, place = np.unique(group[row] * len(distinct) + terms, return_inverse=True)
        counts = np.zeros(len(in_group), dtype=np.int64)
        np.add.at(counts, place, occurrences)
        documents = np.bincount(place, minlength=len(in_group))
        term_group, terms = np.divmod(in_group, max(len(distinct), 1))
        groups = np.unique(group)
        lang, source = np.divmod(np.concatenate((groups, term_group)), max(len(sources), 1))
        blank = np.zeros(len(groups), dtype=np.int64)
        yield pa.RecordBatch.from_arrays(
            [langs.take(pa.array(lang)), sources.take(pa.array(source)),
             pa.concat_arrays([pa.array([""] * len(groups), pa.string()),
                               distinct.take(pa.array(terms)).cast(pa.large_string()).cast(pa.string())]),
             pa.array(np.concatenate((blank, counts))), pa.array(np.concatenate((blank, documents)))],
            names=["lang", "source", "term", "occurrences", "documents"])


def smoothed_share(count: Column, total: Column, terms: Column) -> Column:
    """The smoothed share of a term in billionths: every term counts twice more than it occurs."""
    weight = F.lit(SCALE).cast("decimal(19,0)") * (count + 2).cast("decimal(19,0)")
    return 1 + F.call_function("div", weight, (total + 2 * terms).cast("decimal(19,0)"))


def distance(p, q, divide=np.floor_divide):
    """What a term adds to a comparison; for numpy arrays, or for columns with their own division."""
    return divide((p - q) * (p - q), p + q)


def _column_distance(p: Column, q: Column) -> Column:
    return distance(p, q, lambda a, b: F.call_function("div", a, b))


def _scatter_rows(term: np.ndarray, source: np.ndarray, share: np.ndarray, empty: np.ndarray,
                  peer_empty: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """For each source of a block its number and the distances to all peers, as far as its own terms decide them.

    ``share`` and ``empty`` are the shares of each posting's source with and without the term, ``peer_empty``
    the latter for every peer by number. Terms that two sources share are corrected at the lesser number.
    """
    order = np.lexsort((source, term))
    term, source, share, empty = term[order], source[order], share[order], empty[order]
    # The postings after one's own, up to the end of its term, belong to peers with greater numbers.
    later = np.searchsorted(term, term, side="right") - np.arange(len(term)) - 1
    by_source = np.argsort(source, kind="stable")
    for mine in np.split(by_source, np.flatnonzero(np.diff(source[by_source])) + 1):
        row = np.zeros(len(peer_empty), dtype=np.int64)
        shares, repeats = np.unique(share[mine], return_counts=True)
        step = max(1, HELD_PAIRS // len(row))
        for k in range(0, len(shares), step):
            row += repeats[k:k + step] @ distance(shares[k:k + step, None], peer_empty[None, :])
        held = np.cumsum(later[mine]) // HELD_PAIRS
        for part in np.split(mine, np.flatnonzero(np.diff(held)) + 1):
            own = np.repeat(part, later[part])
            ends = np.cumsum(later[part])
            other = own + 1 + np.arange(len(own)) - np.repeat(ends - later[part], later[part])
            np.add.at(row, source[other],
                      distance(share[own], share[other]) - distance(share[own], empty[other])
                      - distance(empty[own], share[other]) + distance(empty[own], empty[other]))
        yield int(source[mine[0]]), row


def compare_block(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Distances between the sources of one language over a block of its terms, a batch per source.

    Rows without a term name the peers: every source of the language has one.
    """
    rows = pa.Table.from_batches(list(batches)).combine_chunks()
    peers = rows.filter(pc.is_null(rows["term"])).sort_by("number")
    postings = rows.filter(pc.is_valid(rows["term"]))
    if not len(postings):
        return
    columns = {c: postings[c].to_numpy() for c in ("number", "share", "empty_share")}
    terms, _ = _numbered(postings["term"].combine_chunks())
    numbers = np.arange(len(peers))
    for number, row in _scatter_rows(terms, columns["number"], columns["share"], columns["empty_share"],
                                     peers["empty_share"].to_numpy()):
        yield pa.RecordBatch.from_arrays(
            [pa.repeat(rows["lang"][0], len(row)), pa.array(np.minimum(numbers, number)),
             pa.array(np.maximum(numbers, number)), pa.array(row)], names=["lang", "low", "high", "distance"])


def audit_sources(documents: DataFrame, least_documents: int = LEAST_DOCUMENTS,
                  most_terms: int = MOST_TERMS_LISTED) -> DataFrame:
    """Compare the sources of each language: lang, source, part, item, value, rank.

    ``part`` is ``pair`` for the distance to each other source of the language, farthest first, and
    ``term`` for the ``most_terms`` words that a source uses most beyond its language. Only terms
    in at least ``least_documents`` documents of the language count.

    Takes ``text``, ``lang`` and ``source``; other columns are ignored, so their names can't clash. NULLs in
    these are empty strings, and an empty text still makes its source known. Repeated rows count each.
    Equal values are ranked by item. An empty table gives an empty result. Very long texts count whole.

    The pairs returned grow with the square of a language's sources, as asked; the work before them is
    split into blocks of terms, and no task holds more than a block and one value per peer.
    """
    scratch = Scratch(documents.sparkSession, "source_divergence")
    texts = documents.select(*[text_or_empty(c).alias(c) for c in ("text", "lang", "source")])
    counts = (texts.mapInArrow(count_terms, "lang string, source string, term string, occurrences long, documents long")
              .groupBy("lang", "source", "term").agg(F.sum("occurrences").alias("occurrences"), F.sum("documents").alias("documents")))
    # At most one row per source.
    same_term = Window.partitionBy("lang", "term")
    postings = scratch.store(
        counts.select("lang", "source", "term", "occurrences", F.sum("documents").over(same_term).alias("lang_documents"),
                      F.sum("occurrences").over(same_term).alias("lang_occurrences"),
                      (F.min("source").over(same_term) == F.col("source")).alias("first"))
        .where((F.col("lang_documents") >= least_documents) | (F.col("term") == "")).drop("lang_documents"))
    real = F.col("term") != ""
    langs = postings.groupBy("lang").agg(F.count_if(real & F.col("first")).alias("terms"),
                                         F.sum("occurrences").alias("lang_total"))
    sources = scratch.store(
        postings.groupBy("lang", "source").agg(F.sum("occurrences").alias("total"), F.count_if(real).alias("own_terms"))
        .join(langs, "lang").select(
            "*", (F.row_number().over(Window.partitionBy("lang").orderBy("source")) - 1).cast("long").alias("number"),
            F.when(F.col("terms") > 0, smoothed_share(F.lit(0), F.col("total"), F.col("terms"))).alias("empty_share")))
    shares = (postings.where(real).join(sources, ["lang", "source"])
              .withColumn("share", smoothed_share(F.col("occurrences"), F.col("total"), F.col("terms"))))
    pairs = _pairs(shares, sources, blocks=postings.count() // BLOCK_POSTINGS + 1)
    lang_share = smoothed_share(F.col("lang_occurrences"), F.col("lang_total"), F.col("terms"))
    terms = (shares.withColumn("lang_share", lang_share).where(F.col("share") > F.col("lang_share"))
             .select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"),
                     _column_distance(F.col("share"), F.col("lang_share")).alias("value")))
    ranks = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    return (pairs.withColumn("rank", F.row_number().over(ranks))
            .unionByName(terms.withColumn("rank", F.row_number().over(ranks)).where(F.col("rank") <= most_terms)))


def _pairs(shares: DataFrame, sources: DataFrame, blocks: int) -> DataFrame:
    peers = sources.select("lang", "number", F.lit(None).cast("string").alias("term"), "empty_share",
                           F.lit(0).cast("long").alias("share"), F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"))
    blocked = shares.withColumn("block", F.pmod(F.xxhash64("term"), F.lit(blocks)).cast("int")).select(peers.columns)
    compared = (blocked.unionByName(peers).groupBy("lang", "block")
                .applyInArrow(compare_block, "lang string, low long, high long, distance long")
                .groupBy("lang", "low", "high").agg(F.sum("distance").alias("distance")))
    a, b = sources.alias("a"), sources.alias("b")
    neither = F.col("a.terms") - F.col("a.own_terms") - F.col("b.own_terms")
    # Without terms there are no shares and nothing differs.
    unused = F.coalesce(neither * _column_distance(F.col("a.empty_share"), F.col("b.empty_share")), F.lit(0))
    return (a.join(b, (F.col("a.lang") == F.col("b.lang")) & (F.col("a.number") != F.col("b.number")))
            .select(F.col("a.lang").alias("lang"), F.col("a.source").alias("source"), F.col("b.source").alias("item"),
                    F.least("a.number", "b.number").alias("low"), F.greatest("a.number", "b.number").alias("high"),
                    unused.alias("unused"))
            .join(compared, ["lang", "low", "high"], "left")
            .select("lang", "source", F.lit("pair").alias("part"), "item",
                    (F.coalesce("distance", F.lit(0)) + F.col("unused")).alias("value")))
