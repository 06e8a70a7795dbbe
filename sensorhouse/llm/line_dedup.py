"""Removing passages that repeat across documents, found as chunks of lines.

A text is read as lines; a line of prose that runs on is read sentence by
sentence.  A rolling hash over neighbouring line hashes picks the chunk
boundaries at its local minima, so boundaries depend on nearby content only: a
passage is cut alike wherever it stands, and every inner chunk has two lines or
more.  Chunks are grouped by their bytes over the whole corpus, and those found
in several documents stay in the one with the smallest id.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorhouse.llm.texts import n_words, whole
from sensorhouse.operators.barriers import fence

# Zero-width places after a line break, or after the space that follows a sentence.
_LINE_ENDS = r"(?<=\n)|(?<=[.!?] )"


def _rolling(lines: str) -> Column:
    """For each line, the hash of its own and the previous line's hash."""
    own = F.transform(F.col(lines), lambda line: F.xxhash64(line))
    return F.zip_with(own, F.concat(F.array(F.lit(0).cast("long")), own), lambda one, before: F.xxhash64(one, before))


def with_chunks(documents: DataFrame, text: str = "text") -> DataFrame:
    """Each row as the struct ``row``, with the array ``chunks`` whose texts add up to the text."""
    # Each fence keeps an array that a later step reads by position from being computed per element.
    lined = fence(documents.select(F.struct("*").alias("row"), F.split(whole(text), _LINE_ENDS).alias("lines")))
    rolled = fence(lined.withColumn("rolling", _rolling("lines")))
    # The extra element that the shifted array adds at the end is never a line.
    last = F.size("lines")
    starts = F.filter(
        F.sequence(F.lit(1), last),
        lambda at: (at == 1)
        | ((at > 2) & (at < last)
           & (F.get("rolling", at - 1) < F.get("rolling", at - 2))
           & (F.get("rolling", at - 1) < F.get("rolling", at))),
    )
    started = fence(rolled.select("row", "lines", starts.alias("starts")))
    ends = F.concat(F.slice("starts", F.lit(2), F.size("lines")), F.array(last + 1))
    return started.select(
        "row",
        F.zip_with(
            "starts",
            ends,
            lambda start, end: F.struct(
                F.array_join(F.slice(F.col("lines"), start, end - start), "").alias("text"), (end - start).alias("lines")
            ),
        ).alias("chunks"),
    )


def repeated_chunks(documents: DataFrame, *, doc_id: str = "doc_id", text: str = "text", least_words: int = 8) -> DataFrame:
    """Chunks of two lines or more found in several documents: (chunk, keeper).

    ``chunk`` is the hash of the chunk's text and ``keeper`` the smallest id
    that has it.  Grouping compares the texts byte by byte.  A hash that two
    different texts share is left out, so a hash found here stands for one text.
    """
    chunks = with_chunks(documents, text).select(F.col(f"row.{doc_id}").alias("id"), F.inline("chunks"))
    long_enough = chunks.where((F.col("lines") > 1) & F.col("id").isNotNull() & (n_words("text") >= least_words))
    texts = long_enough.groupBy(F.xxhash64("text").alias("chunk"), "text").agg(F.min("id").alias("keeper"), F.max("id").alias("last"))
    hashes = texts.groupBy("chunk").agg(F.count(F.lit(1)).alias("texts"), F.min("keeper").alias("keeper"), F.max("last").alias("last"))
    return hashes.where("texts = 1 and keeper < last").select("chunk", "keeper")


def dedup_lines(documents: DataFrame, *, doc_id: str = "doc_id", text: str = "text", least_words: int = 8) -> DataFrame:
    """The documents without the chunks that a document of smaller id has too.

    Returns the input columns with the shortened text, and ``removed_chunks``
    and ``removed_words``.  All rows are returned, also those left empty.  Null
    texts stay null.  Rows with a null id are returned unchanged.  Repeated rows
    share an id, so neither loses a chunk to the other.  An empty table gives an
    empty result, and input columns named like the two new ones are replaced.
    """
    plain = documents.drop("removed_chunks", "removed_words")
    repeated = repeated_chunks(plain, doc_id=doc_id, text=text, least_words=least_words)
    places = (
        with_chunks(plain, text)
        .select(F.col(f"row.{doc_id}").alias("id"), F.inline("chunks"))
        .where("lines > 1 and id is not null")
        .select("id", F.xxhash64("text").alias("chunk"))
    )
    removed = (
        places.join(repeated, "chunk")
        .where("id > keeper")
        .groupBy("id")
        .agg(F.collect_set("chunk").alias("removed"))
    )
    rows = plain.select(F.struct("*").alias("row"))
    joined = rows.join(removed, F.col(f"row.{doc_id}") == removed["id"], "left")
    # Only texts that lose something are cut into chunks again.
    cut = with_chunks(joined.withColumn("cut", F.when(F.col("removed").isNotNull(), F.col(f"row.{text}"))), "cut")

    def is_removed(chunk: Column) -> Column:
        return (chunk["lines"] > 1) & F.array_contains("row.removed", F.xxhash64(chunk["text"]))

    split = cut.select(
        F.col("row.row").alias("own"),
        F.col("row.removed").isNotNull().alias("shortened"),
        F.filter("chunks", lambda chunk: F.coalesce(is_removed(chunk), F.lit(False))).alias("gone"),
        F.filter("chunks", lambda chunk: ~F.coalesce(is_removed(chunk), F.lit(False))).alias("left"),
    )
    shortened = F.when(F.col("shortened"), F.array_join(F.col("left")["text"], "")).otherwise(F.col("own")[text])
    return split.select(
        *[shortened.alias(name) if name == text else F.col("own")[name].alias(name) for name in plain.columns],
        F.size("gone").cast("long").alias("removed_chunks"),
        n_words(F.array_join(F.col("gone")["text"], " ")).alias("removed_words"),
    )
