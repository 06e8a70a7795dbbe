"""Prepare a text corpus for training: filter, remove repeats, mix sources and pack into sequences.

Each stage takes (spark, documents, folder) and returns a DataFrame.  All but
the last return the columns of the documents they were given.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorhouse.llm import line_dedup, mixing, near_duplicates, packing, quality
from sensorhouse.llm.jobs import tokenizer_file
from sensorhouse.llm.texts import n_words, stored
from sensorhouse.sources.tables import read_table


def quality_rules(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the documents that fail no quality rule."""
    return quality.quality_ledger(docs).where(quality.passes(quality.STRICT)).select(*docs.columns)


def repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Remove passages that an earlier document has; documents of nothing else go."""
    shortened = line_dedup.dedup_lines(docs).where((F.col("removed_chunks") == 0) | (n_words("text") > 0))
    return shortened.withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def near_duplicate_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near duplicates: the one with the smallest id.

    Rows are told apart by a stored number, so of rows that share an id or have
    none, one is kept too.
    """
    numbered = stored(docs.select(F.monotonically_increasing_id().alias("row"), F.struct("*").alias("doc")), "numbered")
    groups = near_duplicates.near_duplicate_groups(numbered.select("row", "doc.text"), doc_id="row")
    order = F.struct(F.col("doc.doc_id").isNull().alias("no_id"), F.col("doc.doc_id").alias("id"), "row")
    members = groups.join(numbered.select("row", order.alias("order")), "row")
    kept = members.groupBy("component_id").agg(F.min("order").alias("first")).select("first.row")
    return numbered.join(kept, "row", "left_semi").select("doc.*")


def source_mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat or leave out documents until each source has its target share of words."""
    return mixing.emit_mix(docs, mixing.mix_sources(docs))


def packed_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut the documents into token sequences whose lengths are powers of two."""
    return packing.pack_documents(docs, tokenizer_file("byte_bpe_50k.json"))


STAGES = [
    ("quality rules", quality_rules),
    ("line dedup", repeated_lines),
    ("near duplicates", near_duplicate_documents),
    ("source mix", source_mix),
    ("packing", packed_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents table, storing the result of each."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
