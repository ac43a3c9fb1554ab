"""Benchmark decontamination that also catches questions with changed numbers, names and units.

Texts are reduced to templates: numbers, names and units become typed placeholders,
case and closing punctuation go. Windows of five template words are joined by hash
with those of the benchmark. Where windows hold placeholders, their values must fit
together: within one occurrence, each value of the item must be replaced by one and
the same value, as in a question that was asked again with other figures. Windows with
another value than the most frequent one are left out. A window of placeholders alone
says nothing, so it is joined by its values: lists of numbers match only equal lists.

The words that windows cover decide. A document leaks an item when it holds four fifths of
its words, with any values; or half of its words with the same values, as an edited or
shortened copy does; or a long passage of it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starforge.llm.text import text_or_empty, words
from starforge.sources.catalog import checkpoint_root

WINDOW_WORDS = 5
LEAST_SHARE = 0.8
LEAST_SAME_SHARE = 0.5
# Fewer words than this are a common phrase, unless they are the whole item.
LEAST_WORDS = 8
# So many equal words in one place are a copied passage, however long the item is.
PASSAGE_WORDS = 30
UNITS = ("%", "°C", "cm", "ft", "g", "h", "hours", "kg", "km", "lb", "m", "miles", "min", "minutes", "ml", "mm", "s",
         "seconds", "€", "$", "£")
CLOSING = r"(?<=\S)[.,;:!?\"')\]]+(?=\s|$)"
# Benchmarks with up to this many windows are sent to every task, larger ones are joined by shuffling.
MOST_BROADCAST_WINDOWS = 1_000_000


def template(text: Column) -> Column:
    """The text with placeholders. Words keep their number and order, so both texts align word by word."""
    # A capital inside a sentence marks a name; one that opens a sentence says nothing.
    named = F.regexp_replace(text, r"(?<=[^\s.!?:] )\p{Lu}\p{Ll}[\p{L}'-]*", "<name>")
    units = "|".join(u.replace("$", r"\$") for u in UNITS)
    measured = F.regexp_replace(named, rf"(?<=\d )(?:{units})(?=[\s.,;!?]|$)", "<unit>")
    numbered = F.regexp_replace(measured, r"\d+(?:[.,]\d+)*", "<num>")
    return F.lower(F.regexp_replace(numbered, CLOSING, ""))


def _windows(texts: DataFrame, key: str, places: bool = False) -> DataFrame:
    """(key, start, hash, slots): hashed template windows, with the placeholders' values in texts that have any.

    With ``places``, slots also tell at which word each value stands.
    """
    def slot(word: Column, place: Column) -> Column:
        value = F.col("said")[place]
        return F.when(word.startswith("<"), F.struct((place + 1).alias("at"), value.alias("value")) if places else value)

    # Placeholders are looked up once a text, not once a window.
    split = (texts.select(key, text_or_empty("text").alias("text")).withColumn("template", template(F.col("text")))
             .withColumn("form", words(F.col("template")))
             .withColumn("said", F.when(F.col("template").rlike("<(?:name|unit|num)>"), words(F.col("text"))))
             .withColumn("said", F.when(F.col("said").isNotNull(), F.transform("form", slot))))

    def window(start: Column) -> Column:
        slots = F.when(F.col("said").isNotNull(), F.filter(
            F.slice("said", start, F.lit(WINDOW_WORDS)), lambda s: s.isNotNull()))
        return F.struct(start.alias("start"), F.xxhash64(F.slice("form", start, F.lit(WINDOW_WORDS))).alias("hash"),
                        slots.alias("slots"))

    starts = F.sequence(F.lit(1), F.size("form") - (WINDOW_WORDS - 1))
    values = F.transform("slots", lambda s: F.regexp_replace(s["value"] if places else s, CLOSING, ""))
    return (split.where(F.size("form") >= WINDOW_WORDS)
            .select(key, F.explode(F.transform(starts, window)).alias("window")).select(key, "window.*")
            .withColumn("hash", F.when(F.size("slots") == WINDOW_WORDS, F.xxhash64(values)).otherwise(F.col("hash"))))


def _fitting(windows: Column, pairs: Column) -> Column:
    """The windows of an occurrence whose values fit together.

    A value of the item that met several values keeps the most frequent one, of equally frequent ones its own.
    """
    said = F.transform(pairs, lambda p: F.struct(p["item"], p["document"]))
    values = F.array_distinct(said)
    counted = F.transform(values, lambda v: F.struct(
        v["item"].alias("item"), F.size(F.filter(said, lambda s: s == v)).alias("n"),
        (v["item"] == v["document"]).alias("same"), v["document"].alias("document")))
    rare = F.filter(counted, lambda v: F.exists(counted, lambda o: (o["item"] == v["item"]) & (o > v)))
    unfit = F.transform(rare, lambda v: F.struct(v["item"], v["document"]))
    fitting = F.filter(windows, lambda w: ~F.exists(
        w["pairs"], lambda p: F.array_contains(unfit, F.struct(p["item"], p["document"]))))
    return F.when(F.size(F.array_distinct(F.transform(values, lambda v: v["item"]))) == F.size(values), windows).otherwise(
        fitting)


def find_leaks(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """One row per document and benchmark item it holds: doc_id, item_id, share and changed.

    Takes (doc_id, text) and (item_id, text); other columns are ignored. ``share`` is
    the part of the item's words found; ``changed`` tells whether placeholder values
    differ from the item's where most of it was found. NULL and empty texts, and items of
    fewer than five words, match nothing. Repeated rows count once. Empty tables give an empty result.
    """
    checkpoint_root(documents.sparkSession)
    items = _windows(benchmark, "item_id", places=True).select(
        "item_id", F.col("start").alias("item_start"), "hash", F.col("slots").alias("item_slots")).checkpoint()
    totals = items.groupBy("item_id").agg((F.max("item_start") + (WINDOW_WORDS - 1)).alias("words"))
    small = items.count() <= MOST_BROADCAST_WINDOWS
    met = _windows(documents, "doc_id").join(F.broadcast(items) if small else items, "hash")
    # Slots of one window as (place in the item, item's value, document's value), without closing punctuation.
    pairs = F.zip_with("item_slots", "slots", lambda i, d: F.struct(
        i["at"].alias("at"), F.regexp_replace(i["value"], CLOSING, "").alias("item"),
        F.regexp_replace(d, CLOSING, "").alias("document")))
    window = F.struct(F.col("item_start").alias("start"), F.coalesce(pairs, F.array()).alias("pairs"))
    # An occurrence is a run of windows at the same distance; an item's length bounds what is collected.
    runs = met.groupBy("doc_id", "item_id", (F.col("start") - F.col("item_start")).alias("shift")).agg(
        F.collect_set(window).alias("windows")).withColumn("pairs", F.array_distinct(F.flatten("windows.pairs")))
    replaced = F.filter("pairs", lambda p: p["item"] != p["document"])
    covered = (runs.withColumn("fitting", _fitting(F.col("windows"), F.col("pairs")))
               .withColumn("covered", F.array_distinct(F.flatten(F.transform(
                   "fitting", lambda w: F.sequence(w["start"], w["start"] + (WINDOW_WORDS - 1))))))
               .withColumn("replaced", replaced)
               .withColumn("same", F.array_except("covered", "replaced.at")))

    def together(places: str) -> Column:
        return F.size(F.array_distinct(F.flatten(F.collect_set(places))))

    found = covered.groupBy("doc_id", "item_id").agg(
        together("covered").alias("found"), together("same").alias("same"), F.max(F.size("same")).alias("passage"),
        F.max(F.struct(F.size("covered").alias("n"), (F.size("replaced") > 0).alias("changed")))["changed"].alias("changed"))
    least = F.least(F.lit(LEAST_WORDS), "words")
    leaked = (((F.col("found") >= F.col("words") * LEAST_SHARE) & (F.col("found") >= least))
              | ((F.col("same") >= F.col("words") * LEAST_SAME_SHARE) & (F.col("same") >= least))
              | (F.col("passage") >= PASSAGE_WORDS))
    return (found.join(totals, "item_id").where(leaked)
            .select("doc_id", "item_id", (F.col("found") / F.col("words")).alias("share"), "changed"))
