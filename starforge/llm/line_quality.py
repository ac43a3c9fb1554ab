"""Line-first cleaning: judge every line, drop the bad ones, reject texts that lose too much.

Web text is mostly good or bad by line: menus, cookie notices, symbol noise and
shouted advertising sit between good paragraphs. Each line is tested on its own,
failing lines are removed, and the document is rejected when the removed lines
held more than a share of its characters. Repetition is measured over the whole
text, because a repeated passage may cross lines.
"""

from __future__ import annotations

from functools import reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starforge.llm.text import text_or_empty, words

# Phrases of site furniture; a short line holding one is boilerplate.
BOILERPLATE = (
    "accept cookies", "all rights reserved", "click here", "cookie policy", "javascript is disabled", "log in",
    "powered by", "privacy policy", "read more", "sign up", "subscribe to our newsletter", "terms of service",
    "terms of use",
)
SYMBOLS = r"[#*$%&|<>]"
MIN_WORDS = 20
REPEAT_WINDOW = 8
MAX_REPEATED_PERCENT = 30
MAX_LOST_SHARE = 0.5
SHORT_LINE_WORDS = 12
# Reads no further than one word past a short line.
MORE_THAN_SHORT = (rf"^[\x20\x09-\x0D]*+(?:[^\x20\x09-\x0D]++[\x20\x09-\x0D]++){{{SHORT_LINE_WORDS}}}"
                   r"[^\x20\x09-\x0D]")
# A menu is at least four lines in a row of at most four words each, all without punctuation.
MENU_LINES = 4
MENU_LINE_WORDS = 4
# A line of so many words has punctuation in it, if it is made of sentences.
LONG_LINE_WORDS = 25
TEASER_END = r"(?:\.\.\.|[\u2026\u00bb\u203a>])[\x20\x09-\x0D]*$"


def bad_line(line: Column) -> Column:
    """True for a line of navigation, symbol noise, shouting, boilerplate, or without punctuation where it belongs.

    * navigation: at least three bars, and a bar for every four words or more
    * symbol noise: at least four words, and a third of them end in symbols
    * shouting: at least four words, repeated exclamation marks, and mostly capitals
    * boilerplate: at most twelve words and one of the known phrases
    * teaser: at most twelve words, cut off by an ellipsis or followed by an arrow
    * word list: at least 25 words and no punctuation at all
    """
    n_words = F.size(words(line))
    bars = F.length(line) - F.length(F.replace(line, F.lit("|"), F.lit("")))
    noisy = F.size(F.split(line, SYMBOLS + r"+(?=[\x20\x09-\x0D]|$)", -1)) - 1
    capitals = F.length(F.regexp_replace(line, r"[^\p{Lu}]+", ""))
    small = F.length(F.regexp_replace(line, r"[^\p{Ll}]+", ""))
    phrase = F.lower(line).rlike("|".join(BOILERPLATE))
    return ((line.contains("|") & (bars >= 3) & (bars * 4 >= n_words))
            | (line.rlike(SYMBOLS) & (n_words >= 4) & (noisy * 3 >= n_words))
            | (line.contains("!!") & (n_words >= 4) & (capitals > small))
            | F.when(line.rlike(MORE_THAN_SHORT), ~line.rlike(r"\p{P}") & (n_words >= LONG_LINE_WORDS))
            .otherwise(phrase | line.rlike(TEASER_END)))


def menu_entry(line: Column) -> Column:
    """True for a line that could stand in a menu: a few words without punctuation."""
    return line.rlike(r"[^\x20\x09-\x0D]") & ~line.rlike(r"\p{P}") & (F.size(words(line)) <= MENU_LINE_WORDS)


def _in_menu(entries: Column, place: Column) -> Column:
    """Whether the line at ``place`` belongs to a run of menu entries, from the array of all lines' marks."""
    def run(first: int) -> Column:
        return reduce(and_, (F.coalesce(F.get(entries, place + i), F.lit(False)) for i in range(first, first + MENU_LINES)))
    return F.get(entries, place) & reduce(or_, (run(-back) for back in range(MENU_LINES)))


def _window_hashes(word_list: Column) -> Column:
    """A 64-bit hash of each window of eight words, by starting position."""
    return F.when(F.size(word_list) >= REPEAT_WINDOW, F.transform(
        F.sequence(F.lit(1), F.size(word_list) - (REPEAT_WINDOW - 1)),
        lambda i: F.xxhash64(F.slice(word_list, i, F.lit(REPEAT_WINDOW))))
    ).otherwise(F.array().cast("array<bigint>"))


def _repeated_starts(by_hash: Column) -> Column:
    """Starting positions, ascending, of windows whose hash also occurs elsewhere in ``by_hash``,
    an array of (hash, start) sorted by hash."""
    def repeated(entry: Column, i: Column) -> Column:
        return ((F.get(by_hash, i - 1)["hash"] == entry["hash"])
                | (F.get(by_hash, i + 1)["hash"] == entry["hash"]))
    return F.array_sort(F.transform(
        F.filter(by_hash, lambda e, i: F.coalesce(repeated(e, i), F.lit(False))), lambda e: e["start"]))


def _covered_words(starts: Column) -> Column:
    """Words covered by windows at ``starts``: each covers up to the next start, at most its width."""
    widths = F.transform(starts, lambda s, i: F.least(
        F.coalesce(F.get(starts, i + 1) - s, F.lit(REPEAT_WINDOW)), F.lit(REPEAT_WINDOW)))
    return F.aggregate(widths, F.lit(0), lambda total, w: total + w)


def line_quality(documents: DataFrame) -> DataFrame:
    """One row per document: its measures, the verdict and the cleaned text.

    Takes (doc_id, text); other columns are ignored. Returns doc_id, n_words,
    word_chars, n_symbols, n_dup_lines (lines with a word that equal an earlier
    line), n_repeat_words (words in windows of eight that occur at least twice),
    base_failed (too few words or too much repetition), lost_share (the part of
    the text that bad lines hold), kept and cleaned_text (without bad lines).

    NULL text counts as empty, and an empty text fails for its few words.
    Repeated rows each get their result; an empty table gives an empty one. Long
    texts are measured whole, in time that grows with their length. Every row is judged by itself, so there is no shuffle and no group to grow.
    """
    docs = (documents.select("doc_id", text_or_empty("text").alias("text"))
            .withColumn("words", words(F.col("text")))
            .withColumn("lines", F.split("text", "\n", -1)))
    hashed = docs.withColumn("windows", _window_hashes(F.col("words")))
    some_repeat = F.size(F.array_distinct("windows")) < F.size("windows")
    sorted_windows = F.when(some_repeat, F.array_sort(F.transform(
        "windows", lambda h, i: F.struct(h.alias("hash"), i.alias("start")))))
    starts = hashed.withColumn("by_hash", sorted_windows).withColumn("starts", _repeated_starts(F.col("by_hash")))

    worded = F.filter("lines", lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    measured = (starts.withColumn("worded", worded)
                .withColumn("entries", F.transform("lines", menu_entry))
                .withColumn("good", F.filter("lines", lambda line, i: ~bad_line(line) & ~_in_menu(F.col("entries"), i)))
                .select("doc_id",
                        F.size("words").cast("long").alias("n_words"),
                        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
                        (F.length("text") - F.length(F.regexp_replace("text", SYMBOLS, ""))).cast("long")
                        .alias("n_symbols"),
                        (F.size("worded") - F.size(F.array_distinct("worded"))).cast("long").alias("n_dup_lines"),
                        F.coalesce(_covered_words(F.col("starts")), F.lit(0)).cast("long").alias("n_repeat_words"),
                        F.length("text").alias("n_chars"),
                        F.array_join("good", "\n").alias("cleaned_text")))
    base_failed = ((F.col("n_words") < MIN_WORDS)
                   | (F.col("n_repeat_words") * 100 > F.col("n_words") * MAX_REPEATED_PERCENT))
    lost = F.when(F.col("n_chars") > 0, 1 - F.length("cleaned_text") / F.col("n_chars")).otherwise(F.lit(0.0))
    return (measured.withColumn("base_failed", base_failed).withColumn("lost_share", lost)
            .select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
                    "lost_share", (~F.col("base_failed") & (F.col("lost_share") <= MAX_LOST_SHARE)).alias("kept"),
                    "cleaned_text"))
