"""Fill-in-the-middle samples: a document's middle moves to the end, for a model to fill in.

Cuts are drawn in code points, while texts are stored as UTF-8 bytes.  Instead
of decoding texts or mapping every character to its place, a sparse exception
index lists only the characters of several bytes: at which character each
stands, and how many bytes beyond one it takes.  A binary search in the index
tells how many excess bytes lie before a cut; between exceptions, bytes and
characters run in step, so the rest is an addition.  A purely ASCII text has an
empty index.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorhouse.llm.texts import text_blocks, whole


class Markers(NamedTuple):
    """The strings that open the prefix, the suffix and the middle of a sample."""

    prefix: str = "<P>"
    suffix: str = "<S>"
    middle: str = "<M>"


class ExceptionIndex:
    """Where characters of several bytes stand in UTF-8 text, to turn byte places into character places and back."""

    def __init__(self, utf8: np.ndarray):
        self.first_bytes = np.flatnonzero(utf8 >= 0xC0)
        lead = utf8[self.first_bytes]
        excess = 1 + (lead >= 0xE0).astype(np.int64) + (lead >= 0xF0)
        self.excess_before = np.concatenate(([0], np.cumsum(excess)))
        self.characters = self.first_bytes - self.excess_before[:-1]

    def to_characters(self, at_byte: np.ndarray) -> np.ndarray:
        """How many characters begin before each byte place; a place must be between characters."""
        return at_byte - self.excess_before[np.searchsorted(self.first_bytes, at_byte)]

    def to_bytes(self, at_character: np.ndarray) -> np.ndarray:
        """The byte at which each character begins."""
        return at_character + self.excess_before[np.searchsorted(self.characters, at_character)]


def _utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts of a column without nulls, end to end, and where each text begins and the last ends."""
    column = column.cast(pa.large_binary())
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    held = np.frombuffer(data or b"", np.uint8)[at[0] : at[-1]]
    return held, at - at[0]


def _check(markers: Markers) -> None:
    """Refuse markers that could not be told apart once they stand beside text."""
    for one in markers:
        for other in markers:
            overlap = any(one.endswith(other[:n]) for n in range(1, len(other)))
            if not one or overlap or (one is not other and one in other):
                raise ValueError(f"markers must not be empty, contain or overlap each other: {one!r}, {other!r}")


def infill_documents(
    documents: DataFrame,
    *,
    doc_id: str = "doc_id",
    text: str = "text",
    markers: Markers = Markers(),
    seed: int = 1,
    plain_percent: int = 10,
    spm_percent: int = 20,
) -> DataFrame:
    """Cut every text at two drawn places and move its middle to the end.

    Returns one row per input row: ``doc_id``, n (code points of the text),
    form, prefix_chars, middle_chars and output.  The form is

    - ``psm``: prefix, suffix, middle, each behind its marker;
    - ``spm``: suffix, prefix, middle, for ``spm_percent`` of the others;
    - ``plain``: the text as it is, for ``plain_percent`` of all texts, for
      empty ones, and for those that contain a marker themselves.

    Draws depend on ``seed`` and the id alone, so reruns agree and repeated
    rows are cut alike.  A null text counts as empty, a null id draws as an
    empty id, and an empty table gives no rows.  Texts of any length are cut
    whole; a task holds one such text and its output at a time.  Other input
    columns are not read, so their names cannot clash.
    """
    _check(markers)
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(doc_id).cast("string"), F.lit(""))), 256)
    draws = [F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("long") for i in range(4)]
    rows = documents.select(F.col(doc_id).alias("id"), whole(text).alias("text"), *(draw.alias(f"h{i + 1}") for i, draw in enumerate(draws)))
    has_marker = F.col("text").contains(markers.prefix) | F.col("text").contains(markers.suffix) | F.col("text").contains(markers.middle)
    plain = (F.col("text") == "") | (F.col("h3") % 100 >= 100 - plain_percent) | has_marker
    form = F.when(plain, "plain").when(F.col("h4") % 100 < spm_percent, "spm").otherwise("psm")
    rows = rows.select("id", "text", "h1", "h2", form.alias("form"))
    open_prefix, open_suffix, open_middle = (marker.encode() for marker in markers)

    def rearrange(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches, "text"):
            utf8, begins = _utf8(block.column("text"))
            index = ExceptionIndex(utf8)
            first_character = index.to_characters(begins)
            length = np.diff(first_character)
            draws = np.stack([block.column(name).to_numpy() % (length + 1) for name in ("h1", "h2")])
            cut, cut_end = draws.min(axis=0), draws.max(axis=0)
            cut_byte, end_byte = (index.to_bytes(first_character[:-1] + place) for place in (cut, cut_end))
            forms = block.column("form").to_pylist()
            held = utf8.tobytes()
            outputs = []
            for kind, a, b, c, d in zip(forms, begins[:-1].tolist(), cut_byte.tolist(), end_byte.tolist(), begins[1:].tolist(), strict=True):
                if kind == "plain":
                    outputs.append(held[a:d])
                elif kind == "psm":
                    outputs.append(b"".join((open_prefix, held[a:b], open_suffix, held[c:d], open_middle, held[b:c])))
                else:
                    outputs.append(b"".join((open_suffix, held[c:d], open_prefix, held[a:b], open_middle, held[b:c])))
            uncut = np.array([kind == "plain" for kind in forms])
            yield pa.RecordBatch.from_arrays(
                [block.column("id"), pa.array(length), block.column("form"), pa.array(cut, mask=uncut),
                 pa.array(cut_end - cut, mask=uncut), pa.array(outputs, pa.binary())],
                ["id", "n", "form", "prefix_chars", "middle_chars", "output"],
            )

    kind = rows.schema["id"].dataType.simpleString()
    cut = rows.mapInArrow(rearrange, f"id {kind}, n bigint, form string, prefix_chars bigint, middle_chars bigint, output binary")
    return cut.withColumn("output", F.col("output").cast("string")).withColumnRenamed("id", doc_id)


def restored_text(output: str, form: str, markers: Markers = Markers()) -> Column:
    """The text that a sample was made from, rebuilt from its output and form alone."""
    parts = F.split(F.col(output), "|".join(re.escape(marker) for marker in markers), -1)
    psm, spm = F.concat(parts[1], parts[3], parts[2]), F.concat(parts[2], parts[3], parts[1])
    return F.when(F.col(form) == "plain", F.col(output)).when(F.col(form) == "psm", psm).otherwise(spm)
