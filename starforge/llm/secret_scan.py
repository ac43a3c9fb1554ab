"""Secret scans: credentials in texts, told apart by who else holds them.

Patterns find three kinds of credential, and a fourth, looser kind: long opaque
strings that mix capitals, small letters and digits. How a value spreads over the
corpus then says what it is. A value that many different texts of several owners hold
is a copied example (documentation keys, tutorial passwords); any other looks live.
Copies of one text say nothing about its values, so they count as one text of one owner.
Loose candidates count as secrets only when they look live.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starforge.llm.text import text_or_empty
from starforge.sources.catalog import checkpoint_root

# kind: (pattern, group that holds the secret, least length of that group), in the order that settles ties.
ASSIGNED = (r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 12)
ACCESS = (r"AKIA[A-Z0-9]{14,}", 0, 18)
HEX = (r"[0-9a-f]{16,}", 0, 16)
OPAQUE = (r"[A-Za-z0-9+/_-]{24,}", 0, 24)
KINDS = {"assign": ASSIGNED, "access": ACCESS, "hex": HEX, "opaque": OPAQUE}
BASE_KINDS = ("assign", "access", "hex")

# A value found in this many different texts, with this many owners, is a widely copied example.
COPIED_TEXTS = 10
COPIED_OWNERS = 3
MASK = "[secret]"
# So many matches of a text are put into places at a time.
BLOCK = 256


SPAN_TYPE = "struct<start:int,rank:int,end:int,kind:string,secret_start:int,hash:string>"


def _spans(text: Column, kind: str) -> Column:
    """Spans of one kind, leftmost first and not overlapping; NULL where the pattern finds nothing.

    Offsets count code points, the end is exclusive. ``split`` gives the text between the
    matches and ``regexp_extract_all`` the matches, so their lengths add up to positions.
    Arrays grow by copying, so matches are taken in blocks, and only whole blocks are put together.
    """
    pattern, group, least = KINDS[kind]
    whole = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    value = F.regexp_extract_all(text, F.lit(pattern), F.lit(group))
    parts = F.arrays_zip(F.split(text, pattern, -1).alias("gap"), whole.alias("whole"), value.alias("value"))
    nothing = F.struct(F.lit(0).alias("at"), F.array().cast(f"array<{SPAN_TYPE}>").alias("found"))

    def step(state: Column, part: Column) -> Column:
        start = state["at"] + F.length(part["gap"])
        end = start + F.length(F.coalesce(part["whole"], F.lit("")))
        span = F.struct(start.alias("start"), F.lit(list(KINDS).index(kind)).alias("rank"), end.alias("end"),
                        F.lit(kind).alias("kind"), (end - F.length(part["value"])).alias("secret_start"),
                        F.sha2(part["value"].cast("binary"), 256).alias("hash")).cast(SPAN_TYPE)
        accepted = F.length(part["value"]) >= least
        if kind == "opaque":
            for letters in ("[A-Z]", "[a-z]", "[0-9]"):
                accepted = accepted & part["value"].rlike(letters)
        found = F.when(accepted, F.concat(state["found"], F.array(span))).otherwise(state["found"])
        return F.struct(end.alias("at"), found.alias("found"))

    def join(state: Column, block: Column) -> Column:
        moved = F.transform(block["found"], lambda s: s.withField("start", s["start"] + state["at"]).withField(
            "end", s["end"] + state["at"]).withField("secret_start", s["secret_start"] + state["at"]))
        return F.struct((state["at"] + block["at"]).alias("at"), F.concat(state["found"], F.array(moved)).alias("found"))

    def in_blocks(matches: Column) -> Column:
        firsts = F.sequence(F.lit(1), F.size(matches), F.lit(BLOCK))
        blocks = F.transform(firsts, lambda first: F.aggregate(F.slice(matches, first, BLOCK), nothing, step))
        no_blocks = F.struct(F.lit(0).alias("at"), F.array().cast(f"array<array<{SPAN_TYPE}>>").alias("found"))
        return F.aggregate(blocks, no_blocks, join, lambda state: F.flatten(state["found"]))

    # In an array of its own, so that the patterns run once and not for every block.
    return F.when(text.rlike(pattern), F.transform(F.array(parts), in_blocks)[0])


def _candidates(text: Column) -> Column:
    """All candidate spans of a text by start; opaque ones only where they touch no other span."""
    empty = F.array().cast(f"array<{SPAN_TYPE}>")
    named = F.concat(*[F.coalesce(_spans(text, kind), empty) for kind in BASE_KINDS])
    opaque = F.coalesce(_spans(text, "opaque"), empty)
    return F.struct(named.alias("named"), opaque.alias("opaque"))


def scan_secrets(documents: DataFrame, owner: str = "source") -> DataFrame:
    """One row per document: doc_id, text_hash and its secrets, ordered by position.

    Takes (doc_id, text) and the column that names a text's owner; others are
    ignored. ``secrets`` holds start, end (code points, end exclusive), kind,
    secret_start (where the value itself begins), owners and texts (how many hold the
    same value, copies of a text counted once) and live (it is not a widely copied
    example). Spans of the three named kinds are always returned; opaque ones only when live.

    NULL texts hold nothing; a NULL owner counts as one more owner. Repeated rows
    each get their result; an empty table gives an empty one. Values leave this
    function only as hashes.
    """
    spark = documents.sparkSession
    checkpoint_root(spark)
    text = text_or_empty("text")
    found = documents.select(
        "doc_id", F.struct(F.col(owner)).alias("owner"), F.xxhash64(text).alias("text_hash"),
        _candidates(text).alias("spans"))
    apart = F.filter("spans.opaque", lambda o: ~F.exists(
        "spans.named", lambda n: (n["start"] < o["end"]) & (o["start"] < n["end"])))
    # Small rows without texts. Writing them fixes the row ids and keeps the patterns from running twice.
    found = (found.select("doc_id", "owner", "text_hash", F.concat("spans.named", apart).alias("spans"))
             .withColumn("row_id", F.monotonically_increasing_id()).checkpoint())

    spans = found.where(F.size("spans") > 0).select(
        "row_id", "doc_id", "text_hash", "owner", F.explode("spans").alias("span"))
    # A text with several owners counts for one of them, picked by a hash so that many such texts spread over all.
    holders = (spans.groupBy(F.col("span.hash").alias("hash"), "text_hash")
               .agg(F.min_by("owner", F.xxhash64("owner", "text_hash")).alias("owner")))
    # Texts are counted within each owner first, so that a value copied everywhere is
    # a few rows per task before it moves.
    spread = (holders.groupBy("hash", "owner").agg(F.count(F.lit(1)).alias("texts"))
              .groupBy("hash").agg(F.sum("texts").alias("texts"), F.count(F.lit(1)).alias("owners"))
              .checkpoint())
    judged = (spans.join(spread, spans["span.hash"] == spread["hash"])
              .withColumn("live", (F.col("owners") < COPIED_OWNERS) | (F.col("texts") < COPIED_TEXTS))
              .where(F.col("live") | (F.col("span.kind") != "opaque")))
    secret = F.struct("span.start", "span.rank", "span.end", "span.kind", "span.secret_start", "owners",
                      "texts", "live")
    with_secrets = judged.groupBy("row_id").agg(F.sort_array(F.collect_list(secret)).alias("secrets"))
    return (found.select("row_id", "doc_id", "text_hash").join(with_secrets, "row_id", "left")
            .select("doc_id", "text_hash", F.coalesce("secrets", F.array().cast(
                with_secrets.schema["secrets"].dataType)).alias("secrets")))


def masked(text: Column, secrets: Column) -> Column:
    """The text with the value of each given secret replaced by a mask; overlapping values share one."""
    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("written"))

    def step(state: Column, s: Column) -> Column:
        gap = F.substr(text, state["at"] + 1, s["secret_start"] - state["at"])
        written = F.when(s["secret_start"] >= state["at"], F.concat(state["written"], gap, F.lit(MASK))).otherwise(
            state["written"])
        return F.struct(F.greatest(state["at"], s["end"]).alias("at"), written.alias("written"))

    return F.aggregate(secrets, start, step,
                       lambda state: F.concat(state["written"], F.substr(text, state["at"] + 1, F.length(text))))


def mask_live_secrets(documents: DataFrame, owner: str = "source") -> DataFrame:
    """``documents`` with the values of live secrets masked in ``text``; nothing else changes.

    Widely copied examples stay, and so does every text without a live secret, NULL included.
    """
    live = (scan_secrets(documents, owner=owner)
            .select("doc_id", "text_hash", F.filter("secrets", lambda s: s["live"]).alias("live"))
            .where(F.size("live") > 0).dropDuplicates(["doc_id", "text_hash"])
            .select(F.col("doc_id").alias("__id"), F.col("text_hash").alias("__hash"), F.sort_array(
                F.transform("live", lambda s: F.struct(s["secret_start"].alias("secret_start"),
                                                       s["end"].alias("end")))).alias("__live")))
    joined = documents.join(live, F.col("doc_id").eqNullSafe(F.col("__id"))
                            & (F.xxhash64(text_or_empty("text")) == F.col("__hash")), "left")
    return joined.withColumn("text", F.when(F.col("__live").isNull(), F.col("text")).otherwise(
        masked(F.col("text"), F.col("__live")))).select(*documents.columns)
