"""Shared pieces of the corpus operators: words, stored intermediate tables, Arrow text blocks."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa
import pyarrow.compute
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorhouse.session import new_run_folder

BREAKS = r"\x20\x09-\x0D"


def whole(text: str | Column) -> Column:
    """The text, with null read as empty."""
    return F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit(""))


def words(text: str | Column) -> Column:
    """The maximal runs of characters that are not ASCII white space, as an array."""
    return F.array_remove(F.split(whole(text), f"[{BREAKS}]+"), "")


def n_words(text: str | Column) -> Column:
    """How many words the text has."""
    return F.size(words(text)).cast("long")


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` to the shared scratch folder and read it back.

    Later steps then start from files instead of recomputing the plan, so row
    numbers given before this point stay fixed if an executor is lost.
    """
    folder = new_run_folder(df.sparkSession, purpose)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def text_blocks(batches: Iterable[pa.RecordBatch], column: str, most_bytes: int = 1 << 21) -> Iterator[pa.RecordBatch]:
    """Cut Arrow batches into slices whose ``column`` holds about ``most_bytes`` of text.

    A slice has at least one row, so a single longer text passes whole.
    """
    for batch in batches:
        sizes = pa.compute.binary_length(batch.column(column)).fill_null(0).to_numpy(zero_copy_only=False)
        start = held = 0
        for i, size in enumerate(sizes):
            if i > start and held + size > most_bytes:
                yield batch.slice(start, i - start)
                start, held = i, 0
            held += int(size)
        if start < batch.num_rows:
            yield batch.slice(start)
