"""Token counts of whole texts without moving a single pre-token between tasks.

Counting needs lengths, not ids, and most of a corpus consists of a small set
of pre-tokens.  Two tiers serve the lengths where the text is read:

1. A compact hash table from frequent pre-tokens to their token counts.  Every
   task summarises its own share of the corpus, the short summaries are added
   up, and the table of at most ``table_size`` entries is broadcast.
2. A cache in each worker for the rest.  Unknown pre-tokens are encoded by the
   tokenizer in batches and remembered until the cache is full.

A pre-token here is a run of characters between white space.  The tokenizer's
own pattern drops white space and never joins characters across it, so the
counts of the parts add up to the count of the text.  Texts with a special
string or an unusual separator are encoded whole.
"""

from __future__ import annotations

import os
import re
from collections import Counter
from collections.abc import Iterable, Iterator
from functools import lru_cache
from pathlib import Path

import pyarrow as pa
import pyarrow.compute
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from sensorhouse.llm.texts import text_blocks

# Python splits at these four separators, the tokenizer does not.
_ODD_SEPARATORS = re.compile("[\x1c-\x1f]")


def read_tokenizer(path: str) -> str:
    """The JSON definition of a tokenizer, to be sent to the workers."""
    return Path(path).read_text(encoding="utf-8")


@lru_cache(maxsize=1)
def load_tokenizer(definition: str) -> Tokenizer:
    """Build the tokenizer inside a task; Spark's tasks are the parallelism, so it uses one thread."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


@lru_cache(maxsize=1)
def worker_cache(definition: str, purpose: str) -> dict:
    """What this worker has encoded so far; it outlives a task, as Spark reuses its workers."""
    return {}


def special_strings(tokenizer: Tokenizer) -> re.Pattern[str]:
    """A pattern of the strings that the tokenizer turns into special tokens."""
    found = [re.escape(token.content) for token in tokenizer.get_added_tokens_decoder().values()]
    return re.compile("|".join(found) or r"(?!)")


def frequent_pretokens(documents: DataFrame, text: str = "text", table_size: int = 50_000, summary_size: int = 5_000) -> DataFrame:
    """The most frequent pre-tokens of the whole corpus, as (pretoken, n).

    Each task counts all its texts and passes on its ``summary_size`` most
    frequent pre-tokens, so what is shuffled is bounded by the number of tasks.
    """

    def summarise(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[str] = Counter()
        for block in text_blocks(batches, text):
            for value in block.column(text).to_pylist():
                counts.update((value or "").split())
            if len(counts) > 40 * summary_size:
                counts = Counter(dict(counts.most_common(10 * summary_size)))
        top = [(word, n) for word, n in counts.most_common(summary_size) if len(word) <= 64]
        yield pa.RecordBatch.from_arrays(
            [pa.array([word for word, _ in top], pa.string()), pa.array([n for _, n in top], pa.int64())], ["pretoken", "n"]
        )

    summaries = documents.select(text).mapInArrow(summarise, "pretoken string, n bigint")
    return summaries.groupBy("pretoken").agg(F.sum("n").alias("n")).orderBy(F.desc("n"), "pretoken").limit(table_size)


def count_tokens(
    documents: DataFrame,
    tokenizer_path: str,
    *,
    doc_id: str = "doc_id",
    text: str = "text",
    table_size: int = 50_000,
    cache_size: int = 800_000,
) -> DataFrame:
    """Count the tokens of every text; returns (``doc_id``, n_bytes, n_tokens).

    The result has one row per input row, in which a null text counts as empty
    (0 bytes, 0 tokens), repeated rows are counted each, and a null id stays
    null.  An empty table gives an empty result.  Other input columns are not
    read, so their names cannot clash.
    """
    definition = read_tokenizer(tokenizer_path)
    tokenizer = load_tokenizer(definition)
    frequent = [row.pretoken for row in frequent_pretokens(documents, text, table_size).collect()]
    lengths = [len(encoding) for encoding in tokenizer.encode_batch_fast(frequent, add_special_tokens=False)]
    context = documents.sparkSession.sparkContext
    shared = context.broadcast((definition, dict(zip(frequent, lengths, strict=True))))

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own_definition, table = shared.value
        own = load_tokenizer(own_definition)
        special = special_strings(own)
        cache = worker_cache(own_definition, "lengths")
        cache.update(table)

        def encoded_lengths(texts: list[str]) -> list[int]:
            return [len(encoding) for encoding in own.encode_batch_fast(texts, add_special_tokens=False)]

        for block in text_blocks(batches, "text"):
            texts = [value or "" for value in block.column("text").to_pylist()]
            parts = [None if special.search(value) or _ODD_SEPARATORS.search(value) else value.split() for value in texts]
            unknown = list(set().union(*(part for part in parts if part)).difference(cache))
            if len(cache) + len(unknown) > cache_size:
                cache.clear()
                cache.update(table)
                unknown = list(set().union(*(part for part in parts if part)).difference(cache))
            cache.update(zip(unknown, encoded_lengths(unknown), strict=True))
            tokens = [
                sum(map(cache.__getitem__, part)) if part is not None else encoded_lengths([value])[0]
                for value, part in zip(texts, parts, strict=True)
            ]
            size = pa.compute.binary_length(block.column("text")).cast(pa.int64()).fill_null(0)
            yield pa.RecordBatch.from_arrays([block.column("id"), size, pa.array(tokens, pa.int64())], ["id", "n_bytes", "n_tokens"])

    rows = documents.select(F.col(doc_id).alias("id"), F.col(text).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(count, f"id {kind}, n_bytes bigint, n_tokens bigint").withColumnRenamed("id", doc_id)
