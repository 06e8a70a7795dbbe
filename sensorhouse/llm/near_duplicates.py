"""Near-duplicate documents by SuperMinHash signatures.

Steps, each over all documents:

1. Words are hashed into shingles, and a document becomes its set of distinct
   shingles.  SuperMinHash signs the set: every shingle draws a random order of
   the signature's places together with random ranks, and each place keeps its
   lowest rank.  The draws come level by level, and a document stops once all
   places are filled, since later levels only hold higher ranks.
2. Documents with equal sets are represented by the smallest id.
3. Signatures are cut into bands.  Documents that share a band are candidates.
   They are first compared with the band's smallest id, which settles most of a
   large group of copies without looking at its pairs.  Documents of a band
   that are still in different groups are then compared with each other, in
   blocks.
4. Candidates whose signatures agree closely enough are confirmed on the full
   shingle sets of their texts.
5. Confirmed links are merged by union-find inside tasks and by repeatedly
   shortening chains of links across them, until every member of a group points
   to its smallest id.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorhouse.llm.texts import stored, text_blocks

_PLACES = 256
_ROWS = 6
_BANDS = 32
_HELD_NODES = 1_000_000  # what union-find holds at a time, about 100 MB

_BYTE_VALUES = np.random.default_rng(71).integers(0, 1 << 63, 256, np.uint64) * np.uint64(2) + np.uint64(1)
_SPACES = np.isin(np.arange(256), [32, *range(9, 14)])
_LOWER = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], np.uint8)
_VALUES = np.where(_SPACES, np.uint64(0), _BYTE_VALUES[_LOWER])
_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)


def _mixed(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values, so that every input bit changes every output bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(base: int, n: int) -> np.ndarray:
    powers = np.full(n, base, np.uint64)
    powers[:1] = 1
    return np.multiply.accumulate(powers)


class Shingler:
    """Turns texts into sets of 64-bit shingle hashes, many texts at a time."""

    def __init__(self, width: int) -> None:
        self.width = width
        self.forward = self.backward = np.ones(1, np.uint64)

    def sets(self, texts: pa.Array) -> list[np.ndarray]:
        """The sorted distinct shingles of each text; a text with fewer words than a shingle is one shingle."""
        texts = texts.cast(pa.large_binary()).fill_null(b"")
        offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
        data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]]
        bounds = offsets - offsets[0]
        if len(data) > len(self.forward):
            self.forward, self.backward = _powers(_BASE, len(data)), _powers(_BASE_INVERSE, len(data))
        filled = ~_SPACES[data]
        opens = filled.copy()
        opens[1:] &= ~filled[:-1]
        inner = bounds[:-1][bounds[:-1] < len(data)]
        opens[inner] = filled[inner]
        starts = np.flatnonzero(opens)
        if not len(starts):
            return [np.empty(0, np.uint64)] * len(texts)
        # A word's hash is the sum of its bytes' values times powers of their places, moved to place 0.
        words = _mixed(np.add.reduceat(_VALUES[data] * self.forward[: len(data)], starts) * self.backward[starts])
        first = np.searchsorted(starts, bounds)
        joined = words[: max(len(words) - self.width + 1, 0)].copy()
        for step in range(1, self.width):
            joined = _mixed(joined * np.uint64(_BASE) + words[step : step + len(joined)])
        sets = []
        for begin, end in zip(first[:-1], first[1:], strict=True):
            if end - begin >= self.width:
                sets.append(np.unique(joined[begin : end - self.width + 1]))
            elif end > begin:
                whole = np.array([end - begin], np.uint64)
                for place in range(begin, end):
                    whole = _mixed(whole * np.uint64(_BASE) + words[place : place + 1])
                sets.append(whole)
            else:
                sets.append(np.empty(0, np.uint64))
        return sets


def super_min_hash(sets: list[np.ndarray], places: int = _PLACES) -> np.ndarray:
    """SuperMinHash signatures of non-empty sets, one row each; at most 256 places."""
    sizes = np.array([len(one) for one in sets])
    owner = np.repeat(np.arange(len(sets)), sizes)
    values = np.concatenate(sets)
    ranks = np.full(len(sets) * places, np.inf)
    order: np.ndarray | None = None
    for level in range(places):
        draw = _mixed(values + np.uint64((level + 1) * _BASE % (1 << 64)))
        swap = level + ((draw >> np.uint64(40)) % np.uint64(places - level)).astype(np.int64)
        if level == 0:
            place = swap
        else:
            if order is None:
                # The first level only swapped place 0 with the drawn one.
                order = np.tile(np.arange(places, dtype=np.uint8), (len(values), 1))
                order[np.arange(len(values)), first_swap] = 0
                order[:, 0] = first_swap
            row = np.arange(len(values))
            place = order[row, swap].astype(np.int64)
            order[row, swap] = order[:, level]
            order[:, level] = place
        rank = level + (draw & np.uint64((1 << 40) - 1)).astype(np.float64) / (1 << 40)
        np.minimum.at(ranks, owner * places + place, rank)
        open_sets = np.isinf(ranks.reshape(-1, places)).any(axis=1)
        if not open_sets.any():
            break
        going = open_sets[owner]
        if level == 0:
            first_swap = swap[going]
        elif not going.all():
            order = order[going]
        owner, values = owner[going], values[going]
    return ranks.reshape(-1, places)


def _signed(rows: DataFrame, width: int) -> DataFrame:
    """Per row: id, n_shingles, two digests of the set, the signature's low bytes and its band hashes."""

    def sign(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shingler = Shingler(width)
        for block in text_blocks(batches, "text", 1 << 19):
            sets = shingler.sets(block.column("text"))
            filled = [i for i, one in enumerate(sets) if len(one)]
            places: list[bytes | None] = [None] * len(sets)
            bands: list[np.ndarray | None] = [None] * len(sets)
            if filled:
                bits = _mixed(super_min_hash([sets[i] for i in filled]).view(np.uint64))
                hashes = np.tile(np.arange(_BANDS, dtype=np.uint64), (len(filled), 1))
                for step in range(_ROWS):
                    hashes = _mixed(hashes * np.uint64(_BASE) + bits[:, step : _ROWS * _BANDS : _ROWS])
                low = bits.astype(np.uint8)
                for i, one, band in zip(filled, low, hashes.view(np.int64), strict=True):
                    places[i], bands[i] = one.tobytes(), band
            digests = [(np.add.reduce(_mixed(one)), np.bitwise_xor.reduce(_mixed(one + np.uint64(1)))) for one in sets]
            sums, xors = np.array(digests, np.uint64).view(np.int64).T
            yield pa.RecordBatch.from_arrays(
                [block.column("id"), pa.array([len(one) for one in sets], pa.int64()), pa.array(sums), pa.array(xors),
                 pa.array(places, pa.binary()), pa.array(bands, pa.list_(pa.int64()))],
                ["id", "n_shingles", "sum", "xor", "places", "bands"],
            )

    return rows.mapInArrow(sign, "id bigint, n_shingles bigint, sum bigint, xor bigint, places binary, bands array<bigint>")


def _places(column: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.uint8).reshape(-1, _PLACES)


def _likely(pairs: DataFrame, least: float) -> DataFrame:
    """Of pairs (a, b, places_a, places_b), those whose signatures agree in at least the given share."""

    def compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                agree = (_places(batch.column("places_a")) == _places(batch.column("places_b"))).mean(axis=1)
                yield batch.select(["a", "b"]).filter(pa.array(agree >= least))

    return pairs.mapInArrow(compare, "a bigint, b bigint")


def _confirmed(pairs: DataFrame, texts: DataFrame, width: int, percent: int) -> DataFrame:
    """The pairs whose full shingle sets share at least ``percent`` of their union."""

    def confirm(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shingler = Shingler(width)
        for block in (part for whole in text_blocks(batches, "text_a") for part in text_blocks([whole], "text_b")):
            good = []
            for one, other in zip(shingler.sets(block.column("text_a")), shingler.sets(block.column("text_b")), strict=True):
                both = len(np.intersect1d(one, other, assume_unique=True))
                good.append(100 * both >= percent * (len(one) + len(other) - both))
            yield block.select(["a", "b"]).filter(pa.array(good, pa.bool_()))

    first = pairs.join(texts.select(F.col("id").alias("a"), F.col("text").alias("text_a")), "a")
    both = first.join(texts.select(F.col("id").alias("b"), F.col("text").alias("text_b")), "b")
    return both.select("a", "b", "text_a", "text_b").mapInArrow(confirm, "a bigint, b bigint")


def _merged(links: DataFrame) -> DataFrame:
    """Union-find over the links (a, b) that meet in one task: (a, b) with b the smallest id reached there.

    A task with very many links merges them in several parts.
    """

    def merge(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parent: dict[int, int] = {}

        def root(node: int) -> int:
            top = node
            while (above := parent.setdefault(top, top)) != top:
                top = above
            while node != top:
                parent[node], node = top, parent[node]
            return top

        def merged() -> pa.RecordBatch:
            nodes = [node for node in parent if parent[node] != node]
            return pa.RecordBatch.from_arrays(
                [pa.array(nodes, pa.int64()), pa.array([root(node) for node in nodes], pa.int64())], ["a", "b"]
            )

        for batch in batches:
            for a, b in zip(batch.column("a").to_pylist(), batch.column("b").to_pylist(), strict=True):
                low, high = sorted((root(a), root(b)))
                parent[high] = low
            if len(parent) > _HELD_NODES:
                yield merged()
                parent.clear()
        yield merged()

    return links.mapInArrow(merge, "a bigint, b bigint")


def connected(links: DataFrame) -> DataFrame:
    """For every linked node but the smallest of its group: (a, b) with b the group's smallest id.

    Links are first merged inside tasks, which leaves links from larger to
    smaller ids.  In each round every node finds the smallest id it is linked
    to.  It then points to where that id points, which halves long chains, and
    its other ids are linked to that smallest one.  Links are only replaced by
    links to smaller ids inside the same group, so the rounds end: every node
    then points to one id, which points nowhere itself.
    """
    links = stored(_merged(links).distinct(), "links")
    while True:
        lowest = stored(links.groupBy("a").agg(F.min("b").alias("b")), "links")
        onward = lowest.select(F.col("a").alias("b"), F.col("b").alias("low"))
        if lowest.count() == links.count() and lowest.join(onward, "b", "left_semi").isEmpty():
            return lowest
        pointing = lowest.join(onward, "b", "left").select("a", F.coalesce("low", "b").alias("b"))
        met = links.join(lowest.select("a", F.col("b").alias("low")), "a").where("b <> low")
        bridges = met.select(F.col("b").alias("a"), F.col("low").alias("b"))
        links = stored(_merged(pointing.unionByName(bridges).distinct()).distinct(), "links")


def near_duplicate_groups(
    documents: DataFrame,
    *,
    doc_id: str = "doc_id",
    text: str = "text",
    shingle_words: int = 5,
    percent: int = 80,
    block: int = 2_000,
) -> DataFrame:
    """Group documents whose word shingle sets are alike in at least ``percent`` percent.

    Returns (``doc_id``, n_shingles, component_id) with one row per input row;
    component_id is the smallest id that chains of links reach.  Words are runs
    of characters other than ASCII white space, with ASCII letters in lower
    case.  A text with fewer words than a shingle is one shingle.  Texts without
    words, null ones included, are linked with nothing.  Ids are whole numbers;
    rows with a null id are left out.  Repeated rows fall into one group.  An
    empty table gives no rows.  Other columns are not read.

    A link at exactly 80 percent is missed with a chance of about 1 in 10,000.
    """
    rows = documents.select(F.col(doc_id).cast("bigint").alias("id"), F.col(text).alias("text")).where("id is not null")
    signed = stored(_signed(rows, shingle_words), "signatures")
    same = ["n_shingles", "sum", "xor"]
    alike = signed.where("n_shingles > 0").groupBy(*same).agg(F.min("id").alias("first"))
    # One signature per distinct set.  Ids repeat only with their rows.
    firsts = signed.join(alike.select(F.col("first").alias("id"), *same), ["id", *same], "left_semi")
    distinct = stored(firsts.dropDuplicates(["id", *same]).select("id", "places", "bands"), "signatures")

    banded = distinct.select("id", F.posexplode("bands").alias("band", "hash"))
    buckets = banded.groupBy("band", "hash").agg(F.min("id").alias("hub"), F.count(F.lit(1)).alias("n")).where("n > 1")
    members = stored(banded.join(buckets, ["band", "hash"]), "bands")
    signatures = distinct.select("id", "places")

    def with_places(pairs: DataFrame) -> DataFrame:
        one, other = (signatures.select(F.col("id").alias(side), F.col("places").alias(f"places_{side}")) for side in "ab")
        return pairs.join(one, "a").join(other, "b").select("a", "b", "places_a", "places_b")

    # Signatures agree in about the share that the sets do, within 0.025 for 256 places.
    least = percent / 100 - 0.09
    to_hubs = members.where("id <> hub").select(F.col("hub").alias("a"), F.col("id").alias("b")).distinct()
    likely = stored(_likely(with_places(to_hubs), least), "pairs")
    links = stored(_confirmed(likely, rows, shingle_words, percent), "links")
    groups = connected(links)

    # Members that are not in their hub's group still have to meet the members of other groups.
    grouped = members.join(groups.select(F.col("a").alias("id"), F.col("b").alias("low")), "id", "left").join(
        groups.select(F.col("a").alias("hub"), F.col("b").alias("hub_low")), "hub", "left"
    )
    placed = stored(grouped.select(
        "band", "hash", "id", F.coalesce("low", "id").alias("group"), (F.coalesce("low", "id") != F.coalesce("hub_low", "hub")).alias("apart")
    ), "bands")
    wanted = stored(_apart(placed, signatures, least, block), "pairs")
    found = stored(_linked_groups(wanted, placed, rows, shingle_words, percent), "links")
    final = connected(links.unionByName(found))

    lowest = alike.join(final.select(F.col("a").alias("first"), F.col("b").alias("low")), "first", "left")
    classes = lowest.select(*same, F.coalesce("low", "first").alias("component_id"))
    return signed.select("id", *same).join(classes, same, "left").select(
        F.col("id").alias(doc_id), "n_shingles", F.coalesce("component_id", "id").alias("component_id")
    )


def _apart(placed: DataFrame, signatures: DataFrame, least: float, block: int) -> DataFrame:
    """Likely links between members of one band in different groups: (own, group, partners).

    Only members outside their hub's group are compared with the rest of the
    band.  Both sides are cut into blocks, so no task holds a whole band.  A
    member lists its likely partners of another group in one row, so the rows
    do not grow with the pairs.
    """
    keys = ["band", "hash"]
    open_bands = placed.groupBy(*keys).agg(
        F.ceil(F.count(F.lit(1)) / F.lit(block)).cast("int").alias("blocks"),
        F.ceil(F.count_if("apart") / F.lit(block)).cast("int").alias("apart_blocks"),
        F.count(F.lit(1)).alias("members"),
    ).where("apart_blocks > 0 and members > 2")  # two members have been compared already
    rows = placed.join(open_bands, keys).join(signatures, "id")
    part = F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int")
    apart_part = F.pmod(F.xxhash64("id"), F.col("apart_blocks")).cast("int")
    all_rows = rows.withColumn("part", part).withColumn("apart_part", F.explode(F.sequence(F.lit(0), F.col("apart_blocks") - 1)))
    apart_rows = rows.where("apart").withColumn("apart_part", apart_part).withColumn(
        "part", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    )
    pair_keys = [*keys, "part", "apart_part"]
    columns = [*pair_keys, "id", "group", "places"]

    schema = pa.schema([("own", pa.int64()), ("group", pa.int64()), ("partners", pa.list_(pa.int64()))])

    def compare(one: pa.Table, other: pa.Table) -> pa.Table:
        found = []
        if one.num_rows and other.num_rows:
            other = other.sort_by("group")
            ids, groups, places = other.column("id").to_numpy(), other.column("group").to_numpy(), _places(other.column("places"))
            for own, group, row in zip(one.column("id").to_pylist(), one.column("group").to_pylist(), _places(one.column("places")), strict=True):
                near = np.flatnonzero(((places == row).mean(axis=1) >= least) & (groups != group))
                for part in np.split(near, np.flatnonzero(np.diff(groups[near])) + 1) if len(near) else ():
                    found.append({"own": own, "group": int(groups[part[0]]), "partners": ids[part]})
        return pa.Table.from_pylist(found, schema=schema)

    # Renaming the columns gives each side its own, as both come from the same rows.
    left, right = (side.select(*columns).toDF(*columns).groupBy(*pair_keys) for side in (apart_rows, all_rows))
    return left.cogroup(right).applyInArrow(compare, "own bigint, group bigint, partners array<bigint>")


def _linked_groups(wanted: DataFrame, placed: DataFrame, texts: DataFrame, width: int, percent: int, block: int = 1_000) -> DataFrame:
    """Confirm (own, group, partners) on full shingle sets: one link (a, b) for each group that ``own`` belongs to.

    The members of a wanted group are dealt to blocks, and each text goes once
    to every block that needs it.  One link joins two whole groups, so a block
    stops looking once it has found one.
    """
    groups = wanted.select("group").distinct()
    members = placed.select("id", "group").distinct().join(groups, "group")
    parts = members.groupBy("group").agg(F.ceil(F.count(F.lit(1)) / F.lit(block)).cast("int").alias("parts"))
    bins = max(1, parts.count() // 200)
    bin_of = F.pmod(F.xxhash64("group"), F.lit(bins)).cast("int").alias("bin")
    none = F.lit(None).cast("array<bigint>").alias("partners")
    held = members.join(parts, "group").select("id", bin_of, F.pmod(F.xxhash64("id"), F.col("parts")).cast("int").alias("part"), none)
    asking = wanted.join(parts, "group").select(
        F.col("own").alias("id"), bin_of, F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"), "partners"
    )

    def confirm(rows: pa.Table) -> pa.Table:
        sets: dict[int, np.ndarray] = {}
        shingler = Shingler(width)
        for batch in rows.to_batches():
            for part in text_blocks([batch], "text"):
                sets.update(zip(part.column("id").to_pylist(), shingler.sets(part.column("text")), strict=True))
        here = set(rows.filter(pa.compute.is_null(rows.column("partners"))).column("id").to_pylist())
        links = []
        for own, partners in zip(rows.column("id").to_pylist(), rows.column("partners").to_pylist(), strict=True):
            for partner in here.intersection(partners or ()):
                one, other = sets[own], sets[partner]
                both = len(np.intersect1d(one, other, assume_unique=True))
                if 100 * both >= percent * (len(one) + len(other) - both):
                    links.append((min(own, partner), max(own, partner)))
                    break
        return pa.table({"a": pa.array([a for a, _ in links], pa.int64()), "b": pa.array([b for _, b in links], pa.int64())})

    return held.unionByName(asking).join(texts, "id").groupBy("bin", "part").applyInArrow(confirm, "a bigint, b bigint")
