"""Corpus jobs over a warehouse folder: each takes (spark, folder) and returns a DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorhouse.llm import (
    best_fit,
    infilling,
    line_dedup,
    lm_scoring,
    mixing,
    near_duplicates,
    neighbours,
    packing,
    quality,
    source_divergence,
    token_counts,
    warc,
)
from sensorhouse.session import new_run_folder
from sensorhouse.sources.tables import read_table


def tokenizer_file(name: str) -> str:
    """A vocabulary file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def token_lengths(spark: SparkSession, folder: str, longest: int = 2048) -> DataFrame:
    """Tokens of every document, and whether they exceed a model's context."""
    counted = token_counts.count_tokens(read_table(spark, folder, "documents"), tokenizer_file("word_bpe_49k.json"))
    return counted.withColumn("over_limit", F.col("n_tokens") > longest)


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Every document cut into training sequences of at most 1024 tokens, with a checksum of each piece's ids."""
    pieces = packing.pack_documents(read_table(spark, folder, "documents"), tokenizer_file("byte_bpe_50k.json"))
    return pieces.select(
        "doc_id", "start", "length", F.crc32("tokens").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def deduplicated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the passages that a document of smaller id has too."""
    return line_dedup.dedup_lines(read_table(spark, folder, "documents")).select(
        "doc_id", "text", "removed_chunks", "removed_words"
    )


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth vector."""
    vectors = read_table(spark, folder, "embeddings")
    return neighbours.nearest_neighbours(vectors, vectors.where("vec_id % 20 = 0"), k=20)


def text_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log-probability of every document under a model that has not seen a fifth of them."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 1
    scored = lm_scoring.score_texts(read_table(spark, folder, "documents"), ~held_out)
    return scored.select(
        "doc_id", (~F.col("trained")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score"
    )


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """What the quality rules measured in every document, and whether it is kept."""
    ledger = quality.quality_ledger(read_table(spark, folder, "documents"))
    measures = [F.col(f"measures.{name}") for name in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")]
    return ledger.select(
        "doc_id", *measures, (~quality.passes(quality.BASE)).alias("base_failed"), quality.passes(quality.STRICT).alias("kept"), "failures"
    )


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share at least 80 percent of their word pairs; the smallest id of each is kept."""
    groups = near_duplicates.near_duplicate_groups(read_table(spark, folder, "documents"), shingle_words=2)
    return groups.withColumn("kept", F.col("doc_id") == F.col("component_id"))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to WARC archives in the shared scratch folder, and list what the archives hold."""
    archive = new_run_folder(spark, "warc")
    warc.write_warc(read_table(spark, folder, "pages"), archive)
    return warc.read_warc(spark, archive).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document a mix of sources with weights 1, 2, 3, repeating, takes."""
    mix = mixing.mix_sources(read_table(spark, folder, "documents"))
    return mix.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))


def best_fit_sequences(spark: SparkSession, folder: str, longest: int = 2048) -> DataFrame:
    """Every document placed in as few training sequences as possible, cut only if longer than a sequence."""
    documents = read_table(spark, folder, "documents")
    pieces = best_fit.cut_documents(documents, tokenizer_file("word_bpe_49k.json"), longest=longest)
    return best_fit.pack_best_fit(pieces.select("doc_id", "piece", "start", "length", F.crc32("tokens").alias("ids_crc32")), longest)


def source_audit(spark: SparkSession, folder: str) -> DataFrame:
    """How far the terms of every source depart from its language and from each other source."""
    return source_divergence.audit_sources(read_table(spark, folder, "documents"))


def infilled_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document as a fill-in-the-middle sample, with checksums of the sample and of the text rebuilt from it."""
    samples = infilling.infill_documents(read_table(spark, folder, "documents"))
    return samples.select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars",
        F.sha2("output", 256).alias("output_sha256"), F.sha2(infilling.restored_text("output", "form"), 256).alias("restored_sha256"),
    )
