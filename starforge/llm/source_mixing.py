"""Mixing sources to target weights with a low-discrepancy schedule.

Training reads one long sequence of equal blocks of words. Each source should
hold its target share of every stretch of that sequence, not only of the whole.
The targets fix how many blocks each source gives. The blocks of all sources are
laid side by side on the unit interval, in proportion to their number, and the
van der Corput sequence visits the interval: reversing the binary digits of a
point's place gives the time at which it is visited. Neighbouring places are
visited far apart in time, so every source recurs evenly.

Within a source the visits are ranked, and the k-th visit takes the k-th block of
the source's shuffled documents, beginning again once all are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starforge.llm.text import words
from starforge.sources.catalog import checkpoint_root

# Weights of the sources in the order of their names, repeated as often as needed.
WEIGHT_CYCLE = (3, 1, 2)
# Words of the mix per word of the corpus, and the most a source may be repeated.
MIX_SHARE = 1.5
MOST_REPEATS = 2
BLOCK_WORDS = 1000
# Ranks and running totals are taken within this many parts of a source, then added up.
PARTS = 4096
SLOTS_PER_ROW = 100_000


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHT_CYCLE, share: float = MIX_SHARE,
                   most: float = MOST_REPEATS) -> DataFrame:
    """Add ``target`` to (source, source_size), a table of one row per source.

    Sources in code point order, NULL last, take the weights in turn and share
    ``share`` times all words by weight. A source stops at ``most`` times its size
    and what it leaves is shared again. The sources that stop are those with the
    least room per weight, so one pass in that order finds the final level.
    """
    # Windows without partitions: the table holds one row per source, not per document.
    by_name = Window.orderBy(F.asc_nulls_last("source"))
    turn = (F.row_number().over(by_name) - 1) % len(weights)
    weighted = (sizes.withColumn("weight", F.get(F.array(*[F.lit(float(w)) for w in weights]), turn))
                .withColumn("room", F.col("source_size") * F.lit(float(most))))
    everything = Window.partitionBy()
    fullest = Window.orderBy(F.col("room") / F.col("weight"), F.asc_nulls_last("source")).rowsBetween(
        Window.unboundedPreceding, -1)
    # The level per weight if exactly the sources before this one stop at their room.
    level = ((F.sum("source_size").over(everything) * share - F.coalesce(F.sum("room").over(fullest), F.lit(0.0)))
             / (F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(fullest), F.lit(0.0))))
    levels = weighted.withColumn("level", level)
    place = F.row_number().over(Window.orderBy(F.col("room") / F.col("weight"), F.asc_nulls_last("source")))
    # The first source with room beyond the level; it and all that follow get the level.
    open_source = F.when(F.col("room") > F.col("level") * F.col("weight"), F.struct("place", "level"))
    return (levels.withColumn("place", place).withColumn("final", F.min(open_source).over(everything)["level"])
            .withColumn("target", F.when(F.col("final").isNull(), F.col("room")).otherwise(
                F.least("room", F.col("final") * F.col("weight"))))
            .select("source", "source_size", "target"))


def _running(rows: DataFrame, keys: list[str], part: str, order: list[Column], value: Column, name: str) -> DataFrame:
    """Add the sum of ``value`` over the rows of the same keys that come before, in order of part and ``order``.

    Parts are summed first; their totals, a few thousand rows per key, give each part its
    offset. So the rows of one large source are ordered in many tasks.
    """
    totals = rows.groupBy(*keys, part).agg(F.sum(value).alias("__total"))
    before = Window.partitionBy(*keys).orderBy(part).rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.withColumn("__offset", F.coalesce(F.sum("__total").over(before), F.lit(0))).drop("__total")
    inside = Window.partitionBy(*keys, part).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    return (rows.withColumn("__inside", F.coalesce(F.sum(value).over(inside), F.lit(0)))
            .join(offsets, [*keys, part]).withColumn(name, F.col("__offset") + F.col("__inside"))
            .drop("__offset", "__inside"))


def _sources(sized: DataFrame) -> DataFrame:
    """One row per source: its number, size, target and the slots it takes in the schedule."""
    sizes = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    taken = F.round("target").cast("long")
    blocks = F.ceil(F.col("source_size") / BLOCK_WORDS)
    rounds = F.when(F.col("source_size") > 0, F.expr("taken DIV source_size")).otherwise(F.lit(0))
    last_slots = F.ceil(F.col("rest") / BLOCK_WORDS)
    return (source_targets(sizes)
            .withColumn("source_no", F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))))
            .withColumn("taken", taken).withColumn("blocks", blocks).withColumn("rounds", rounds)
            .withColumn("rest", F.col("taken") - F.col("rounds") * F.col("source_size"))
            .withColumn("slots", F.col("rounds") * F.col("blocks") + last_slots)
            .withColumn("all_slots", F.sum("slots").over(Window.partitionBy()))
            .withColumn("first_slot", F.sum("slots").over(Window.orderBy("source_no")) - F.col("slots"))
            .drop("taken"))


def _schedule(sources: DataFrame) -> DataFrame:
    """The slots of the schedule: visited_at, source_no, block and how many of the block's words are used."""
    spans = sources.where("slots > 0").select("*", F.explode(F.sequence(
        F.lit(0).cast("long"), F.col("slots") - 1, F.lit(SLOTS_PER_ROW).cast("long"))).alias("from_slot"))
    slots = spans.repartition("source_no", "from_slot").select("*", F.explode(F.sequence(
        "from_slot", F.least(F.col("from_slot") + (SLOTS_PER_ROW - 1), F.col("slots") - 1))).alias("slot"))
    digits = F.length(F.bin("all_slots"))
    point = (F.col("first_slot") + F.col("slot")) / F.col("all_slots")
    place = F.floor(point * F.pow(F.lit(2.0), digits)).cast("long")
    # Reversed binary digits: the van der Corput time at which this place is visited.
    visit = F.conv(F.reverse(F.lpad(F.bin(place), digits, F.lit("0"))), 2, 10).cast("long")
    timed = slots.withColumn("visited_at", visit).withColumn(
        "part", F.floor(F.col("visited_at") / F.pow(F.lit(2.0), digits) * PARTS))
    ranked = _running(timed, ["source_no"], "part", [F.col("visited_at"), F.col("slot")], F.lit(1), "rank")
    last = F.col("rank") == F.col("slots") - 1
    used = F.when(last & (F.col("rest") > 0), (F.col("rest") - 1) % BLOCK_WORDS + 1).otherwise(F.lit(BLOCK_WORDS))
    return ranked.select("visited_at", "source_no", (F.col("rank") % F.col("blocks")).alias("block"),
                         used.alias("used"))


def mix_sources(documents: DataFrame, key: str | None = None) -> DataFrame:
    """One row per document: how much of it the mix takes, and when it first comes up.

    Takes (doc_id, source, text); other columns are ignored. Returns doc_id, source,
    size (words), source_size, target (words the source should give), taken (words
    the mix takes of the document, repeats counted) and first_visit (the time of its first
    block in the schedule, NULL if none is taken). ``key`` names a column that tells rows
    apart; it is returned as well.

    A NULL source is a source of its own, the last. NULL and empty texts have size 0
    and are never taken. A source gives its rounded target exactly. Order depends on
    hashes of ids only, so reruns agree; repeated rows are interchangeable. An empty
    table gives an empty result.
    """
    checkpoint_root(documents.sparkSession)
    # Numbers only from here on; writing them keeps the texts from being read again.
    row = key or "__row"
    numbered = documents if key else documents.withColumn(row, F.monotonically_increasing_id())
    sized = numbered.select(row, "doc_id", "source", F.size(words(F.col("text"))).cast("long").alias("size")).checkpoint()
    sources = _sources(sized).checkpoint()
    numbered = sized.join(sources.select(F.col("source").alias("__source"), "source_no", "source_size", "target"),
                          F.col("source").eqNullSafe(F.col("__source"))).drop("__source")
    shuffled = numbered.withColumn("order", F.xxhash64("doc_id")).withColumn(
        "part", F.shiftrightunsigned("order", 52))
    placed = _running(shuffled, ["source_no"], "part", [F.col("order"), F.col("doc_id"), F.col("size")],
                      F.col("size"), "first_word")
    ends = F.col("first_word") + F.col("size")
    pieces = placed.withColumn("ends", ends).select("*", F.explode_outer(F.when(F.col("size") > 0, F.sequence(
        F.expr(f"first_word DIV {BLOCK_WORDS}"), F.expr(f"(ends - 1) DIV {BLOCK_WORDS}")))).alias("block"))
    slots = _schedule(sources)
    block_start = F.col("block") * BLOCK_WORDS
    words_taken = F.greatest(F.lit(0), F.least(F.col("ends"), block_start + F.col("used"))
                             - F.greatest(F.col("first_word"), block_start))
    # Slots grow with the corpus, which their plan does not show; they must not be broadcast.
    met = pieces.join(slots.hint("merge"), ["source_no", "block"], "left").withColumn(
        "words_taken", F.when(F.col("used").isNotNull(), words_taken).otherwise(F.lit(0)))
    return (met.groupBy(row, "doc_id", "source", "size", "source_size", "target", "first_word")
            .agg(F.sum("words_taken").cast("long").alias("taken"),
                 F.min(F.when(F.col("words_taken") > 0, F.col("visited_at"))).alias("first_visit"))
            .drop("first_word", *([] if key else [row])))
