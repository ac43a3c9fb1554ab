"""Corpus jobs: each takes a SparkSession and a folder of corpus tables and returns a DataFrame.

The folder holds ``documents.parquet`` (doc_id, text, lang, source), and for some jobs
``labels.parquet``, ``benchmark.parquet``, ``pages.parquet`` or ``conversations.parquet``.
Texts stay with the operators; the jobs return counts, verdicts and digests per row, which
are small enough to compare between runs.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.llm import (
    byte_pair_codec, chat_format, decontamination, line_quality, near_dedup, quality_classifier, repeated_text,
    secret_scan, source_divergence, source_mixing, warc, whitening,
)
from starforge.llm.text import sha256_hex
from starforge.sources.catalog import scratch_path


def _table(spark: SparkSession, corpus_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{corpus_dir}/{name}.parquet")


def chat_digests(conversations: DataFrame) -> DataFrame:
    """Format conversations, read them back, and digest what was said and what is trained on."""
    formatted = chat_format.format_conversations(conversations).withColumn(
        "turns", chat_format.parse_turns(F.col("formatted"))).withColumn(
        "trained", chat_format.trained_text(F.col("segments")))
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return formatted.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), sha256_hex(said).alias("turns_sha256"),
        F.length("trained").cast("long").alias("loss_chars"), sha256_hex(F.col("trained")).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"))


def source_mix(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """How many words of each document a mix by source weights takes."""
    return source_mixing.mix_sources(_table(spark, corpus_dir, "documents")).select(
        "doc_id", "size", "source_size", "target", "taken", "source", "first_visit")


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def secret_spans(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Credentials in each document, with how many of them look live."""
    found = secret_scan.scan_secrets(_table(spark, corpus_dir, "documents"))

    def count(kind: str) -> Column:
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long")

    named = F.filter("secrets", lambda s: s["kind"].isin(*secret_scan.BASE_KINDS))
    return found.select(
        "doc_id", count("assign").alias("n_assign"), count("access").alias("n_access"), count("hex").alias("n_hex"),
        sha256_hex(_listed(named)).alias("base_sha256"), _listed(F.col("secrets")).alias("spans"),
        F.size(F.filter("secrets", lambda s: s["live"])).cast("long").alias("n_live"))


def line_quality_report(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Quality measures and the line-first verdict of each document."""
    return line_quality.line_quality(_table(spark, corpus_dir, "documents")).drop("cleaned_text")


def held_out(doc_id: Column) -> Column:
    """A fixed quarter of all documents, kept from training so that scores can be judged."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2


def quality_scores(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Quality score of every document by a classifier trained on the labelled ones not held out."""
    documents = _table(spark, corpus_dir, "documents")
    labels = _table(spark, corpus_dir, "labels").where(~held_out(F.col("doc_id")))
    model = quality_classifier.fit_quality_model(documents, labels)
    return quality_classifier.score_quality(documents, model).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
        (F.col("score") >= quality_classifier.THRESHOLD).cast("int").alias("predicted"))


def page_archives(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Archive all pages as WARC files, read them back and report each capture's payload."""
    path = scratch_path(spark, "warc")
    warc.write_archives(_table(spark, corpus_dir, "pages"), path)
    records = warc.read_records(spark, path)
    measured = (records.withColumn("read_bytes", F.octet_length("payload"))
                .withColumn("read_digest", F.when(F.col("record_type") == "response",
                                                  warc.payload_digest(F.col("payload")))).drop("payload", "headers"))
    captures = warc.assemble_captures(measured)
    is_revisit = F.col("response.record_type") == "revisit"
    stored_bytes = F.col("metadata.fields")["payloadlength"].cast("long")
    return captures.select(
        F.col("metadata.fields")["pageid"].cast("long").alias("page_id"),
        F.when(is_revisit, stored_bytes).otherwise(F.col("response.read_bytes")).cast("long").alias("payload_bytes"),
        F.when(is_revisit, F.substring_index("response.payload_digest", ":", -1))
        .otherwise(F.col("response.read_digest")).alias("payload_digest"),
        F.col("response.record_type").alias("record_type"),
        F.col("metadata.fields")["payloadpageid"].cast("long").alias("refers_to"))


def near_duplicate_groups(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Groups of near-duplicate documents, by shingles of four words."""
    return near_dedup.near_duplicates(_table(spark, corpus_dir, "documents"), shingle_words=4)


def benchmark_leaks(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Documents that hold benchmark items, word for word or with other figures and names."""
    return decontamination.find_leaks(_table(spark, corpus_dir, "documents"), _table(spark, corpus_dir, "benchmark"))


def repeated_text_removed(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """What stays of each document once strings of 200 bytes that occur elsewhere are removed."""
    return repeated_text.remove_repeats(_table(spark, corpus_dir, "documents")).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept_text", 256).alias("kept_sha256"))


def whitened_embeddings(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """All embeddings whitened on their sixteen leading components."""
    return whitening.whiten(_table(spark, corpus_dir, "embeddings")).withColumn(
        "deviation", F.col("deviation").cast("long"))


def token_round_trip(spark: SparkSession, corpus_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Digests of each document's token ids and of the text decoded from them."""
    tokenizer = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    encoded = byte_pair_codec.encode_texts(_table(spark, corpus_dir, "documents"), tokenizer)
    return byte_pair_codec.decode_ids(encoded, tokenizer).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        sha256_hex(F.array_join(F.col("ids").cast("array<string>"), ",")).alias("ids_sha256"),
        sha256_hex(F.col("text")).alias("decoded_sha256"))


def source_divergence_report(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """How far the sources of each language are apart, and the words that set each one off."""
    return source_divergence.audit_sources(_table(spark, corpus_dir, "documents"))
