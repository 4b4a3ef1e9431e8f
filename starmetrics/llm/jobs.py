"""The corpus operations applied to the stored tables: each job takes (spark, data_dir)."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmetrics.llm import (boilerplate, decontamination, embedding_forest, licenses, merkle, mixing, quality_rules,
                             repeats, sharding, simhash, toxicity, whitening, zip_archives)
from starmetrics.session import scratch_path

SHARDS = 40
#: Embeddings are whitened in steps of 1/64, shifted to positive numbers.
STEPS, SHIFT = 64, 1_000_000


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _page_number(record_id: str) -> Column:
    return F.nullif(F.regexp_extract(record_id, r"(-?\d+)>$", 1), F.lit("")).cast("long")


def shard_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents in 40 shards of nearly equal bytes, equal texts together."""
    sharded = sharding.assign_shards(_table(spark, data_dir, "documents"), SHARDS)
    return sharded.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                          F.lit(None).cast("int").alias("grown_shard"))


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's SimHash fingerprint and the group of near copies it belongs to."""
    found = simhash.near_duplicates(_table(spark, data_dir, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("simhash"), 16, "0")).alias("fingerprint"), "component_id")


def documents_without_shared_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents without the lines that ten or more sources share."""
    return boilerplate.remove_shared_lines(_table(spark, data_dir, "documents"))


def vector_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each vector's number of near copies and the group it belongs to."""
    return embedding_forest.near_duplicate_vectors(_table(spark, data_dir, "embeddings"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's toxicity, and whether it was kept from training."""
    scored = toxicity.score_documents(_table(spark, data_dir, "documents").select("doc_id", "text"),
                                      _table(spark, data_dir, "labels"))
    return scored.select("doc_id", toxicity.held_out("doc_id").alias("held_out"), F.col("toxicity").alias("score"),
                         (F.col("toxicity") >= toxicity.CUTOFF).cast("int").alias("predicted"))


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The words taken of each document to bring every source to its target."""
    mix = mixing.Mix(_table(spark, data_dir, "documents"))
    schema = "pattern string, source_size long, target double"
    sources = spark.createDataFrame([(pattern, mix.sizes[source], float(mix.targets[source])) for pattern, (source,) in mix.members.items()], schema)
    return mix.taken().join(F.broadcast(sources), "pattern").select("doc_id", "size", "source_size", "target", "taken")


def benchmark_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passages of documents that copy a benchmark item."""
    found = decontamination.find_copies(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))
    return found.drop("text_hash")


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """License notices in documents."""
    return licenses.find_licenses(_table(spark, data_dir, "documents"))


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's words, those removed as repeats of earlier documents, and a digest of the rest."""
    cleaned = repeats.remove_repeats(_table(spark, data_dir, "documents"))
    return cleaned.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pages written to packaged web archives and read back from them."""
    written = zip_archives.write_packages(_table(spark, data_dir, "pages"), scratch_path(spark, "web-archives"))
    return zip_archives.read_packages(spark, written).select(
        _page_number("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        _page_number("refers_to").alias("refers_to"))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of each document's text, and whether it passes the quality rules of its language."""
    judged = quality_rules.judge_documents(_table(spark, data_dir, "documents"), _table(spark, data_dir, "labels"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")


def manifest_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's proof in the dataset's manifest, tried on a copy of the documents.

    In that copy the capital letters of about a fifth of the texts are lower-cased, so that the audit has something to find.
    """
    docs = _table(spark, data_dir, "documents")
    changed = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    lowered = F.translate("text", string.ascii_uppercase, string.ascii_lowercase)
    fields = ("doc_id", "source", "lang", "n_chars")
    proven = merkle.prove(docs, merkle.digest(*fields, "text"), F.when(changed, merkle.digest(*fields, lowered)))
    audited = proven.withColumn("folded_root", merkle.folded(F.coalesce("claimed", "leaf"), F.col("path")))
    return audited.select("doc_id", "leaf", "subroot", "root", F.sha2(merkle.siblings(F.col("path")), 256).alias("proof_sha256"),
                          "folded_root", (F.col("folded_root") == F.col("root")).alias("verified"))


def whitened_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each embedding's leading whitened components, one row per component."""
    vectors = _table(spark, data_dir, "embeddings").select(
        "vec_id", whitening.fixed_point(F.col("embedding"), STEPS, SHIFT).alias("x"))
    components = F.posexplode(F.arrays_zip("whitened", "explained")).alias("place", "_c")
    return whitening.whiten(vectors).select("vec_id", "n", "deviation", "identity_error", components).select(
        "vec_id", (F.col("place") + 1).alias("component"), "n", "deviation", "_c.whitened", "_c.explained", "identity_error")
