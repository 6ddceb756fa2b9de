"""The operators applied to the stored tables ``documents``, ``labels`` and ``benchmark``.

Each query reads its whole tables from ``<tables_dir>/<table>.parquet`` and returns one row per document, or
per piece of one, with counts and digests that make its result easy to compare.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postpulse.llm import (
    decontamination, host_rules, line_dedup, manifest, packing, passages, personal_data, quality, secret_scan, simhash, suffix_dedup, toxicity,
    whitening,
)
from postpulse.llm.labelled import held_out
from postpulse.session import work_root


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    work_root(spark)
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document stand in 13-word passages that an earlier document has, and what is left."""
    found = passages.drop_repeated_passages(_table(spark, tables_dir, "documents"))
    return found.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"), F.size("spans").alias("n_spans"))


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document cut into sequences of a power of two tokens, with a checksum of each piece's ids."""
    pieces = packing.pack_by(_table(spark, tables_dir, "documents"), os.environ["TOKENIZER_DIR"])
    return pieces.select("doc_id", "start", "length", F.crc32("tokens").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset", "bucket")


def _scored(docs: DataFrame, score: Column, least: float) -> DataFrame:
    scored = docs.select("doc_id", held_out().alias("held_out"), score.alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= least).cast("int"))


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The toxicity score of every document, and whether it was held out of training."""
    docs = _table(spark, tables_dir, "documents")
    return _scored(docs, toxicity.train(docs, _table(spark, tables_dir, "labels")).column(), 0.5)


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The quality score of every document, and whether it was held out of training."""
    docs = _table(spark, tables_dir, "documents")
    return _scored(docs, quality.train(docs, _table(spark, tables_dir, "labels")).column(), 0.3)


def host_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rule counts of every document and whether it stays, given its own text and its source's failure rate."""
    judged = host_rules.judge_documents(_table(spark, tables_dir, "documents"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "shrunk_rate")


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def _of_kinds(*kinds: str) -> Column:
    return F.filter("spans", lambda s: s["kind"].isin(*kinds))


def secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each document holds passwords, access keys, long hexadecimal strings and other secrets."""
    found = secret_scan.scan(_table(spark, tables_dir, "documents"))

    kinds = ("assign", "access", "hex")
    return found.select(
        "doc_id", *[F.size(_of_kinds(kind)).cast("long").alias(f"n_{kind}") for kind in kinds],
        F.sha2(_listed(_of_kinds(*kinds)), 256).alias("base_sha256"), _listed(F.col("spans")).alias("spans"),
    )


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The SimHash fingerprint of each document and the smallest id among its near duplicates."""
    found = simhash.near_duplicates(_table(spark, tables_dir, "documents"))
    return found.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def repeated_strings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many bytes of each document stand in strings of 400 bytes that occur elsewhere, and what is left."""
    found = suffix_dedup.drop_repeated_strings(_table(spark, tables_dir, "documents"))
    return found.select("doc_id", "n_bytes", "n_removed", F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document that holds a benchmark item, with the item, its place and the edits between the two."""
    return decontamination.find_leaks(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"))


def line_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many lines each document has, how many repeat an earlier line or nearly so, and a digest of the rest."""
    found = line_dedup.drop_similar_lines(_table(spark, tables_dir, "documents").select("doc_id", "text"))
    return found.select("doc_id", "n_lines", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def personal(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each document holds mail and network addresses, card and phone numbers and other personal data."""
    found = personal_data.scan(_table(spark, tables_dir, "documents"))
    kinds = ("email", "ip", "card", "phone")
    return found.select(
        "doc_id", *[F.size(_of_kinds(kind)).cast("long").alias(f"n_{kind}") for kind in kinds],
        F.sha2(_listed(_of_kinds(*kinds)), 256).alias("base_sha256"), _listed(F.col("spans")).alias("spans"),
    )


def document_manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's place in a Merkle manifest, and whether its proof notices a changed ``n_chars``.

    The check changes ``n_chars`` of about every seventh document, chosen by its id, before it follows the proof.
    """
    docs = _table(spark, tables_dir, "documents")

    def row(n_chars: Column) -> Column:
        return manifest.leaf(F.col("doc_id"), F.col("source"), F.col("lang"), n_chars, F.col("text"))

    is_changed = (F.crc32(F.col("doc_id").cast("string")) % 7 == 0) & F.col("n_chars").isNotNull()
    changed = F.when(is_changed, row(F.col("n_chars") + 1))
    leaves = docs.select("doc_id", "lang", row(F.col("n_chars")).alias("leaf"), changed.alias("changed"))
    proven = manifest.prove(leaves, "lang", ["doc_id"])
    folded = proven.select(
        "doc_id", "leaf", "subroot", "root", manifest.proof_digest(F.col("path")).alias("proof_sha256"),
        manifest.fold(F.coalesce("changed", "leaf"), F.col("path")).alias("folded_root"),
    )
    return folded.withColumn("verified", F.col("folded_root") == F.col("root"))


def whitened_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every embedding on the 32 largest principal components of all, each scaled to variance one."""
    return whitening.whiten(_table(spark, tables_dir, "embeddings"))
