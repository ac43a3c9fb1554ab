"""From raw documents to a training mix, in five stages.

Each stage takes (spark, docs, sf_dir), works on everything its predecessor kept and returns a
DataFrame. ``run`` writes each result as Parquet under the shared checkpoint folder and
reads it again for the next stage, so a lost executor never sends work back by more than one stage.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.llm import decontamination, near_dedup, quality_classifier, secret_scan, source_mixing
from starforge.llm.scratch import Scratch
from starforge.llm.text import text_or_empty
from starforge.sources.catalog import scratch_path


def _key() -> Column:
    """The document's id; without one, a number made from its text, above all ids in use."""
    of_text = F.shiftrightunsigned(F.xxhash64(text_or_empty("text")), 2) + F.lit(2 ** 62)
    return F.coalesce(F.col("doc_id").cast("long"), of_text)


def keep_good_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that a classifier trained on the labelled ones scores below its threshold."""
    model = quality_classifier.fit_quality_model(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return quality_classifier.keep_quality(docs, model)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the least id of each group of near-duplicates, and repeated rows once."""
    keyed = docs.withColumn("__key", _key())
    groups = near_dedup.near_duplicates(keyed.select(F.col("__key").alias("doc_id"), "text"))
    # Ids only: those of copies, and those that several rows share.
    seen = (groups.groupBy(F.col("doc_id").alias("seen")).agg(F.max("kept").alias("kept"), F.count(F.lit(1)).alias("n"))
            .where("NOT kept OR n > 1").checkpoint())
    once = keyed.join(seen, keyed["__key"] == seen["seen"], "left_anti")
    repeated = seen.where("kept")
    if not repeated.isEmpty():
        once = once.unionByName(keyed.join(repeated, keyed["__key"] == repeated["seen"], "left_semi")
                                .dropDuplicates(["__key", "text"]))
    return once.drop("__key")


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item, also with other figures or names."""
    keyed = docs.withColumn("__key", _key())
    leaks = decontamination.find_leaks(keyed.select(F.col("__key").alias("doc_id"), "text"),
                                       spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    leaked = leaks.select(F.col("doc_id").alias("leaked_id")).distinct()
    return keyed.join(leaked, keyed["__key"] == leaked["leaked_id"], "left_anti").drop("__key")


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask credentials that look live; every document stays."""
    return secret_scan.mask_live_secrets(docs)


def mix_by_source(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents the mix takes, with how many of their words it takes and when they first come up."""
    # Stored, so that both sides of the join see the same numbers.
    rows = Scratch(spark, "mixed_rows").store(docs.withColumn("__row", F.monotonically_increasing_id()))
    mix = source_mixing.mix_sources(rows.select("__row", "doc_id", "text", "source"), key="__row").where("taken > 0").select(
        F.col("__row").alias("__mixed"), *[F.col(c).alias(_free_name(c, docs)) for c in ("size", "target", "taken", "first_visit")])
    return rows.join(mix, rows["__row"] == mix["__mixed"]).drop("__row", "__mixed")


def _free_name(name: str, docs: DataFrame) -> str:
    """The name for a new column; where documents have one of that name, ``mix_`` goes before it."""
    taken = {c.lower() for c in docs.columns}
    while name in taken:
        name = f"mix_{name}"
    return name


STAGES = [
    ("quality", keep_good_text),
    ("near_duplicates", keep_one_of_each_group),
    ("benchmark_leaks", drop_benchmark_leaks),
    ("secrets", mask_secrets),
    ("mix", mix_by_source),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents`` and return the training mix."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        path = scratch_path(spark, "corpus_pipeline", name)
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
