"""Packing pieces of documents into as few sequences as possible.

Only lengths matter for packing, and a length is a whole number up to the
sequence length.  So the problem is solved on the histogram of lengths, which
has at most as many rows for a trillion pieces as for a thousand:

1. Reduction by dominance, after Martello and Toth.  A small set of lengths is
   fixed as a sequence for good if any other way to fill up the same sequence
   could be exchanged for it without needing more sequences.  A piece that
   meets one of exactly the missing length is the common case.  What is fixed
   leaves the problem.
2. Best fit for what remains, longest first: each piece goes where it leaves
   the least room.

Equal sequences are planned together, with how often they occur.  Spark then
numbers the pieces of each length and looks up each piece's place by that
number.  No piece moves to a task or group by its length.
"""

from __future__ import annotations

import re
from array import array
from bisect import bisect_left, bisect_right, insort
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from sensorhouse.llm.texts import stored, text_blocks
from sensorhouse.llm.token_counts import load_tokenizer, read_tokenizer, special_strings, worker_cache

# Python splits words at these four separators, the tokenizer does not.
_NOT_SPACE = re.compile("[\x1c-\x1f]")

# A planned sequence: (length, pieces of it) pairs, and how many sequences are filled like this.
Plan = tuple[tuple[tuple[int, int], ...], int]


class _Lengths:
    """How many pieces of each length are left to place."""

    def __init__(self, counts: dict[int, int]):
        self.left = Counter({length: n for length, n in counts.items() if n})
        self.present = sorted(self.left)

    def take(self, length: int, n: int) -> None:
        self.left[length] -= n
        if not self.left[length]:
            del self.left[length]
            self.present.remove(length)

    def smallest(self, n: int, without: int, above: int = 0) -> list[int]:
        """The ``n`` shortest pieces longer than ``above``, or all if fewer, leaving out one piece of length ``without``."""
        found: list[int] = []
        for i in range(bisect_right(self.present, above), len(self.present)):
            length = self.present[i]
            found += [length] * min(n - len(found), self.left[length] - (length == without))
            if len(found) == n:
                break
        return found

    def longest(self, room: int, without: Counter[int]) -> int:
        """The longest piece that fits into ``room``, not counting the pieces ``without``; 0 if there is none."""
        for i in range(bisect_right(self.present, room) - 1, -1, -1):
            if self.left[self.present[i]] > without[self.present[i]]:
                return self.present[i]
        return 0


def _dominating_set(lengths: _Lengths, length: int, capacity: int) -> list[int] | None:
    """A set with a piece of ``length`` that is at least as good as any other set with it, or None if none is known.

    A set dominates another if the other's pieces can be dealt onto its own so
    that none is overfull.  Exchanging the two then never takes more sequences.
    """
    room = capacity - length
    best = lengths.longest(room, Counter([length]))
    if not best:
        return [length]
    three = lengths.smallest(3, length)
    if best == room or sum(three[:2]) > room or len(three) < 2:
        return [length, best]  # the rest of any other set is one piece, or fits into the room that best fills
    if len(three) == 3 and sum(three) <= room:
        return None
    # At most two more pieces fit.  They dominate other pairs if none has both pieces longer than the second.
    second = lengths.longest(room - best, Counter([length, best]))
    longer = lengths.smallest(2, length, second)
    if second and (len(longer) < 2 or sum(longer) > room):
        return [length, best, second]
    return None


def fixed_sequences(lengths: _Lengths, capacity: int) -> Iterator[Plan]:
    """Fix dominating sets, longest pieces first, and take them out of ``lengths``."""
    for length in reversed(lengths.present.copy()):
        while lengths.left[length] and (chosen := _dominating_set(lengths, length, capacity)):
            contents = Counter(chosen)
            times = min(lengths.left[one] // n for one, n in contents.items())
            for one, n in contents.items():
                lengths.take(one, n * times)
            yield tuple(contents.items()), times


def best_fit_sequences(lengths: _Lengths, capacity: int) -> Iterator[Plan]:
    """Place all pieces left, longest first, each where it leaves the least room."""
    by_room: defaultdict[int, list[Plan]] = defaultdict(list)
    rooms: list[int] = []

    def put(room: int, contents: tuple[tuple[int, int], ...], sequences: int) -> None:
        if sequences:
            if not by_room[room]:
                insort(rooms, room)
            by_room[room].append((contents, sequences))

    for length in reversed(lengths.present):
        count = lengths.left[length]
        while count:
            i = bisect_left(rooms, length)
            if i == len(rooms):
                room, contents, sequences = capacity, (), count
            else:
                room = rooms[i]
                contents, sequences = by_room[room].pop()
                if not by_room[room]:
                    del rooms[i]
            each = min(room // length, count)
            filled = min(sequences, count // each)
            put(room - each * length, (*contents, (length, each)), filled)
            if contents:
                put(room, contents, sequences - filled)
            count -= each * filled
    for plans in by_room.values():
        yield from plans


def plan_sequences(counts: dict[int, int], capacity: int) -> list[Plan]:
    """Which lengths share a sequence of at most ``capacity``, for the given number of pieces of each length."""
    lengths = _Lengths(counts)
    return [*fixed_sequences(lengths, capacity), *best_fit_sequences(lengths, capacity)]


def _places(plans: list[Plan]) -> pd.DataFrame:
    """One row per run of equal pieces that are placed alike, in the order of length.

    ``first`` numbers the run's first piece among all pieces in that order.
    """
    rows, sequence = [], 0
    for contents, times in plans:
        offset = 0
        for length, each in contents:
            rows.append((length, each * times, sequence, each, offset))
            offset += each * length
        sequence += times
    runs = pd.DataFrame(rows, columns=["length", "n", "sequence", "each", "offset"], dtype="int64").sort_values("length")
    return runs.assign(first=runs["n"].cumsum() - runs["n"])


@F.pandas_udf(LongType())
def _number_in_task(lengths: Iterator[pd.Series]) -> Iterator[pd.Series]:
    """Number the pieces of each length within a task, from 0."""
    seen: Counter[int] = Counter()
    for batch in lengths:
        yield batch.groupby(batch).cumcount() + batch.map(seen).fillna(0).astype("int64")
        seen.update(batch.value_counts().to_dict())


def pack_best_fit(pieces: DataFrame, capacity: int, length: str = "length") -> DataFrame:
    """Add sequence_id and offset to every piece, using as few sequences of at most ``capacity`` as it can.

    In a sequence, pieces follow one another without gaps from offset 0.  All
    columns of ``pieces`` are kept, but for its own sequence_id and offset, which
    are replaced.  Equal rows are placed each.  An empty table stays empty.
    Lengths must be whole numbers from 1 to ``capacity``; others, and nulls,
    raise ValueError.
    """
    size = F.col(length).cast("long")
    rows = pieces.select(F.struct("*").alias("piece"), size.alias("length"), F.spark_partition_id().alias("task"))
    rows = stored(rows.withColumn("number", _number_in_task.asNondeterministic()("length")), "pieces")
    tasks = rows.groupBy("length", "task").agg(F.count("*").alias("n"))
    earlier = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    tasks = stored(tasks.withColumn("earlier", F.coalesce(F.sum("n").over(earlier), F.lit(0))), "piece-numbers")

    counts = {row["length"]: row["n"] for row in tasks.groupBy("length").agg(F.sum("n").alias("n")).limit(capacity + 2).collect()}
    if any(one is None or not 0 < one <= capacity for one in counts):
        raise ValueError(f"lengths must be whole numbers from 1 to {capacity}")
    places = pieces.sparkSession.sparkContext.broadcast(_places(plan_sequences(counts, capacity)))

    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, number: pd.Series) -> pd.DataFrame:
        runs = places.value
        piece = length.map(runs.groupby("length")["first"].min()).to_numpy() + number.to_numpy()
        run = runs.iloc[np.searchsorted(runs["first"], piece, side="right") - 1]
        nth, within = np.divmod(piece - run["first"].to_numpy(), run["each"].to_numpy())
        return pd.DataFrame({"sequence_id": run["sequence"].to_numpy() + nth, "offset": run["offset"].to_numpy() + within * length.to_numpy()})

    placed = rows.join(tasks.select("length", "task", "earlier"), ["length", "task"]).select(
        "piece", place("length", F.col("number") + F.col("earlier")).alias("place")
    )
    piece = F.col("piece").withField("sequence_id", F.col("place.sequence_id")).withField("offset", F.col("place.offset"))
    return placed.select(piece.alias("piece")).select("piece.*")


def cut_documents(
    documents: DataFrame,
    tokenizer_path: str,
    *,
    doc_id: str = "doc_id",
    text: str = "text",
    longest: int = 2048,
    end_id: int = 0,
    cache_size: int = 800_000,
) -> DataFrame:
    """Tokenize every text; only documents of more than ``longest`` tokens are cut, into pieces of that many.

    Returns one row per piece: ``doc_id``, piece (from 0), start (the document's
    tokens before it), length and tokens (little-endian unsigned 32-bit ids).
    Every document ends with ``end_id``; a null or empty text is that one token.
    Repeated rows are cut each, a null id stays null, and an empty table gives no
    pieces.  A very long text is tokenized whole, in one task.  Other input
    columns are not read, so their names cannot clash.

    The tokenizer must drop white space and join nothing across it.
    """
    shared = documents.sparkSession.sparkContext.broadcast(read_tokenizer(tokenizer_path))

    def pieces(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = load_tokenizer(shared.value)
        special = special_strings(tokenizer)
        cache: dict[str, bytes] = worker_cache(shared.value, "ids")

        def encoded(texts: list[str]) -> list[bytes]:
            return [array("I", found.ids).tobytes() for found in tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

        (bar,) = array("I", encoded(["|"])[0])

        def encoded_words(words: set[str]) -> Iterator[tuple[str, bytes]]:
            """Encode words as one text, which is faster; the bars between them show where each ends."""
            barred = [word for word in words if "|" in word]
            plain = list(words.difference(barred))
            (ids,) = encoded([" | ".join([*plain, ""])])
            ends = 4 * np.flatnonzero(np.frombuffer(ids, np.uint32) == bar)
            yield from zip(barred, encoded(barred), strict=True)
            yield from zip(plain, map(ids.__getitem__, map(slice, [0, *(ends[:-1] + 4).tolist()], ends.tolist())))

        for block in text_blocks(batches, "text"):
            texts = [value or "" for value in block.column("text").to_pylist()]
            parts = [None if special.search(value) or _NOT_SPACE.search(value) else value.split() for value in texts]
            if len(cache) > cache_size:
                cache.clear()
            unknown = set().union(*(part for part in parts if part)).difference(cache)
            cache.update(encoded_words(unknown))
            owner, number, start, tokens = [], [], [], []
            for i, (value, part) in enumerate(zip(texts, parts, strict=True)):
                ids = b"".join(map(cache.__getitem__, part)) if part is not None else encoded([value])[0]
                ids += end_id.to_bytes(4, "little")
                for n, at in enumerate(range(0, len(ids), 4 * longest)):
                    owner.append(i)
                    number.append(n)
                    start.append(at // 4)
                    tokens.append(ids[at : at + 4 * longest])
            for word in unknown:
                if len(word) > 100:  # long strings seldom come again and would fill the worker's memory
                    del cache[word]
            yield pa.RecordBatch.from_arrays(
                [block.column("id").take(pa.array(owner)), pa.array(number, pa.int32()), pa.array(start, pa.int64()),
                 pa.array([len(ids) // 4 for ids in tokens], pa.int64()), pa.array(tokens, pa.binary())],
                ["id", "piece", "start", "length", "tokens"],
            )

    rows = documents.select(F.col(doc_id).alias("id"), F.col(text).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(pieces, f"id {kind}, piece int, start bigint, length bigint, tokens binary").withColumnRenamed("id", doc_id)
