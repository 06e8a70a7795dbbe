"""Packing documents into training sequences by powers of two.

A document of n tokens is cut into pieces whose lengths are powers of two:
as many full sequences as fit, then one piece for every bit set in the
remainder.  Each piece is a sequence of its own, so no sequence crosses
documents and none needs padding.  Sequences of one length form a bucket, and
a training batch is drawn from one bucket.

Sequence ids carry the bucket in their high bits.  A bucket is therefore one
contiguous id range, found without sorting or shuffling any token.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorhouse.llm.texts import text_blocks
from sensorhouse.llm.token_counts import load_tokenizer, read_tokenizer, special_strings, worker_cache

_BUCKET_SHIFT = 58  # below it: Spark's partition number and the row number in the partition

# White space as the tokenizer's pattern knows it.
_SPACE = "".join(
    map(chr, (*range(9, 14), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000))
)
# Places where the tokenizer's pattern always begins a new pre-token: a word takes the one space
# before it, and the rest of a run of white space stands alone.
_UNITS = re.compile(f" ?[^{_SPACE}]+|[{_SPACE}]+(?![^{_SPACE}])|[{_SPACE}]+")


def piece_lengths(n_tokens: int, sequence_length: int) -> list[int]:
    """Powers of two that add up to ``n_tokens``, longest first, none above ``sequence_length``."""
    full, rest = divmod(n_tokens, sequence_length)
    return [sequence_length] * full + [1 << bit for bit in reversed(range(rest.bit_length())) if rest >> bit & 1]


def pack_documents(
    documents: DataFrame,
    tokenizer_path: str,
    *,
    doc_id: str = "doc_id",
    text: str = "text",
    sequence_length: int = 1024,
    end_id: int = 0,
    cache_size: int = 800_000,
) -> DataFrame:
    """Cut every document into sequences whose lengths are powers of two.

    Returns one row per piece: ``doc_id``, start (the document's tokens before
    the piece), length, tokens (little-endian unsigned 32-bit ids), doc_tokens
    (with the end token), sequence_id and offset (always 0: a piece fills its
    sequence).  Every document ends with ``end_id``; a null or empty text is
    that one token.  Repeated rows are packed each, a null id stays null, and
    an empty table gives no pieces.  Other input columns are not read.

    ``sequence_length`` must be a power of two.
    """
    if sequence_length < 1 or sequence_length & (sequence_length - 1):
        raise ValueError("sequence_length must be a power of two")
    shared = documents.sparkSession.sparkContext.broadcast(read_tokenizer(tokenizer_path))

    def pieces(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = load_tokenizer(shared.value)
        special = special_strings(tokenizer)
        cache: dict[str, bytes] = worker_cache(shared.value, "ids")

        def encoded(units: list[str]) -> Iterator[bytes]:
            for encoding in tokenizer.encode_batch_fast(units, add_special_tokens=False):
                yield array("I", encoding.ids).tobytes()

        for block in text_blocks(batches, "text"):
            texts = [value or "" for value in block.column("text").to_pylist()]
            parts = [None if special.search(value) else _UNITS.findall(value) for value in texts]
            if len(cache) > cache_size:
                cache.clear()
            unknown = list(set().union(*(part for part in parts if part)).difference(cache))
            cache.update(zip(unknown, encoded(unknown), strict=True))
            rows: list[tuple[int, int, int, bytes, int]] = []
            for i, (value, part) in enumerate(zip(texts, parts, strict=True)):
                ids = b"".join(map(cache.__getitem__, part)) if part is not None else next(encoded([value]))
                ids += end_id.to_bytes(4, "little")
                start, total = 0, len(ids) // 4
                for length in piece_lengths(total, sequence_length):
                    rows.append((i, start, length, ids[4 * start : 4 * (start + length)], total))
                    start += length
            owner, start, length, tokens, total = zip(*rows, strict=True)
            yield pa.RecordBatch.from_arrays(
                [block.column("id").take(pa.array(owner)), pa.array(start, pa.int64()), pa.array(length, pa.int64()),
                 pa.array(tokens, pa.binary()), pa.array(total, pa.int64())],
                ["id", "start", "length", "tokens", "doc_tokens"],
            )

    rows = documents.select(F.col(doc_id).alias("id"), F.col(text).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    cut = rows.mapInArrow(pieces, f"id {kind}, start bigint, length bigint, tokens binary, doc_tokens bigint")
    bucket = F.log2("length").cast("long")
    return cut.withColumnRenamed("id", doc_id).withColumns({
        "sequence_id": F.shiftleft(bucket, _BUCKET_SHIFT).bitwiseOR(F.monotonically_increasing_id()),
        "offset": F.lit(0).cast("long"),
    })
