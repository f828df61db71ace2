"""The text operators applied to the tables of a data folder.

Each job takes (spark, data_dir), reads whole tables and returns one row per
document, or per piece or pair where that is what its operator finds.
"""

from __future__ import annotations

import os
import uuid
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.llm import (additive, leaks, licenses, manifest, packing, phrases, quality, secrets, shards, simhash,
                             token_counts, token_files, toxicity)
from tablewright.session import ensure_checkpoint_dir, shared_dir
from tablewright.sources.tables import read_table


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """A tokenizer file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def risk_controlled_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality signals of every document and whether it is kept.

    ``base_failed`` marks texts of fewer than 20 words or with over 30% of them in
    repeated runs. The others are judged by rules that together reject at most 1% of the
    good documents of each language, with 95% confidence; ``rejected_by`` names them.
    """
    ensure_checkpoint_dir(spark)
    held = quality.text_signals(read_table(spark, data_dir, "documents"), ["doc_id", "lang"]).checkpoint()
    base = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    held = held.withColumn("base_failed", base)
    labels = read_table(spark, data_dir, "labels").groupBy("doc_id").agg(F.min("quality").alias("quality"))
    labels = labels.where(F.col("quality").isNotNull())
    cutoffs = quality.controlled_cutoffs(held.where(~base).join(labels, "doc_id"), "lang", F.col("doc_id"),
                                         F.col("quality") == 1)
    judged = quality.apply_cutoffs(held, cutoffs.checkpoint(), "lang")
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
                         (~F.col("base_failed") & (F.size("rejected_by") == 0)).alias("kept"), "rejected_by")


def document_token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes all documents as files of token ids and returns what the files hold of each one."""
    folder = shared_dir(spark, "token-files", uuid.uuid4().hex)
    manifest = token_files.write_token_files(read_table(spark, data_dir, "documents"), folder,
                                             tokenizer_path("word_bpe_49k.json"), end_id=2)
    return token_files.read_token_files(manifest, folder).select(
        F.col("id").alias("doc_id"), "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in 16 shards of near-equal size in bytes, copies of a text together."""
    text = F.encode(F.coalesce("text", F.lit("")), "utf-8")
    docs = read_table(spark, data_dir, "documents").select(
        "doc_id", (F.octet_length(text) + 1).cast("bigint").alias("size"), F.crc32(text).alias("text_crc32"),
        F.xxhash64(text).alias("text_hash"))
    placed = shards.shard_by_size(docs, 16, size=F.col("size"), group=F.col("text_hash"), id=F.col("doc_id"))
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The SimHash of every document and the group of near-duplicates that it belongs to."""
    groups = simhash.near_duplicates(read_table(spark, data_dir, "documents"))
    return groups.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with each benchmark item that it repeats."""
    return leaks.find_leaks(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))


def license_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """License phrases and statements in every document, and how sure they are."""
    found = licenses.scan_licenses(read_table(spark, data_dir, "documents"))
    phrase_labels = F.transform("phrases", lambda p: p["label"])
    block_labels = F.transform("blocks", lambda b: b["label"])

    def joined(labels):
        return F.array_join(F.array_sort(F.array_distinct(labels)), ",")

    surest = F.array_max(F.transform("blocks", lambda b: b["share"]))
    return found.select(
        "doc_id", "n_words", F.size("phrases").cast("bigint").alias("n_base"),
        F.array_min(F.transform("phrases", lambda p: p["first"])).alias("first_word"),
        F.array_max(F.transform("phrases", lambda p: p["first"])).alias("last_word"),
        joined(phrase_labels).alias("base_labels"), joined(F.concat(phrase_labels, block_labels)).alias("labels"),
        F.when(F.size("phrases") > 0, 1.0).otherwise(F.coalesce(surest, F.lit(0.0))).alias("score"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely each document is toxic, by a model that three in four labelled documents teach."""
    docs, held_out = read_table(spark, data_dir, "documents"), toxicity.held_out(F.col("doc_id"))
    model = toxicity.fit_toxicity(docs, read_table(spark, data_dir, "labels").where(~held_out))
    return toxicity.score_toxicity(docs, model, ["doc_id"]).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in every document: counts by pattern, and where they stand."""
    found = secrets.scan_secrets(read_table(spark, data_dir, "documents"), ["doc_id"])

    def count(kind):
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")

    def joined(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    base = F.filter("secrets", lambda s: s["kind"] != "novel")
    return found.select("doc_id", count("assign"), count("access"), count("hex"),
                        F.sha2(joined(base), 256).alias("base_sha256"), joined(F.col("secrets")).alias("spans"))


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it is too long for a context of 1024."""
    counts = token_counts.count_tokens(read_table(spark, data_dir, "documents"), tokenizer_path("byte_bpe_50k.json"))
    return token_counts.mark_long(counts, 1024)


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where every piece of every document stands in training sequences of at most 2048 tokens."""
    return packing.pack_documents(read_table(spark, data_dir, "documents"), tokenizer_path("byte_bpe_50k.json"), end_id=0)


def phrase_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2000 phrases of each language whose two to four words keep together most."""
    frequent = phrases.frequent_phrases(read_table(spark, data_dir, "documents"), least=30)
    return phrases.best_of_each(phrases.collocations(frequent), 2000).select(
        "lang", "rank", "phrase", "a", "l", "r", "n", "score")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely each document is a good one, by a model that three in four labelled documents teach."""
    ensure_checkpoint_dir(spark)
    held_out = toxicity.held_out(F.col("doc_id"))
    shapes = additive.text_shapes(read_table(spark, data_dir, "documents"), ["doc_id"]).checkpoint()
    model = additive.fit_quality(shapes, read_table(spark, data_dir, "labels").where(~held_out))
    return additive.score_quality(shapes, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))


def row_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """A Merkle manifest of all documents by language, and a trial of it.

    For the trial, a third of the rows (by the CRC-32 of their ids) have their
    capitals A-Z lower-cased. ``folded_root`` follows from the rows as they are then,
    and ``verified`` tells whether it is still the root.
    """
    fields = [F.col(c) for c in ("doc_id", "source", "lang", "n_chars")]
    small = F.translate("text", ascii_uppercase, ascii_lowercase)
    changed = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 0
    docs = read_table(spark, data_dir, "documents").select(
        "doc_id", "lang", manifest.row_digest([*fields, F.col("text")]).alias("leaf"),
        F.when(changed, manifest.row_digest([*fields, small])).alias("changed"))
    held = manifest.merkle_manifest(docs, "lang", "doc_id", "leaf", ["changed"])
    siblings = F.col("siblings")
    return held.select("doc_id", "leaf", "subroot", "root", manifest.siblings_digest(siblings).alias("proof_sha256"),
                       manifest.fold(F.coalesce("changed", "leaf"), siblings).alias("folded_root")
                       ).withColumn("verified", F.col("folded_root") == F.col("root"))
