"""Mixing sources to target weights by systematic sampling.

Every source gets a target in words.  Each of its documents is expected to
appear target / source size times.  Put in order of size, the documents take
up intervals of that length on a line; one offset per source is added, and a
document is emitted once per integer its interval crosses.  A source's total
therefore stays within about one document's size of its target, however uneven
the sizes are.

The offset is the one of 16, evenly spread from a random one, whose total is
nearest to the target.  That choice depends on the sizes, so a document's mean
number of copies over many seeds is only close to target / source size, and in
a source of few documents it can be well off.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorhouse.llm.texts import n_words, stored
from sensorhouse.operators.positions import global_positions

_OFFSETS = 16

def cyclic_weights(sources: DataFrame, source: str = "source", cycle: tuple[int, ...] = (1, 2, 3)) -> DataFrame:
    """Weigh distinct sources by a repeating cycle, in code point order with null last."""
    keyed = sources.select(source).distinct().withColumn("last", F.col(source).isNull())
    numbered = global_positions(keyed, ["last", source], "place")
    weights = F.array(*[F.lit(float(weight)) for weight in cycle])
    return numbered.select(source, F.get(weights, F.pmod(F.col("place") - 1, F.lit(len(cycle))).cast("int")).alias("weight"))


def source_targets(sizes: DataFrame, weights: DataFrame, *, source: str = "source", most_copies: int = 3) -> DataFrame:
    """Share the words of all sources by weight, none above ``most_copies`` times its own size.

    ``sizes`` has one row per source with source_size, ``weights`` one with
    weight.  What a source at its limit cannot take is shared again among the
    others.  Returns (source, source_size, target).
    """
    table = stored(
        sizes.join(weights, sizes[source].eqNullSafe(weights[source])).select(
            sizes[source], "source_size", "weight", (F.col("source_size") * most_copies).alias("most")
        ),
        "mixing-sources",
    )
    # The words a unit of weight gets.  It only rises, and every round fixes at least one more
    # source at its limit, so the rounds end.
    total = table.agg(F.sum("source_size")).first()[0] or 0
    share = 0.0
    while True:
        free = F.col("most") > F.col("weight") * share
        row = table.agg(F.sum(F.when(~free, F.col("most"))), F.sum(F.when(free, F.col("weight")))).first()
        if not row[1]:
            break
        raised = (total - (row[0] or 0)) / row[1]
        if raised <= share:
            break
        share = raised
    target = F.least(F.col("most").cast("double"), F.col("weight") * share)
    return table.select(source, "source_size", target.alias("target"))


def mix_sources(
    documents: DataFrame,
    weights: DataFrame | None = None,
    *,
    doc_id: str = "doc_id",
    text: str = "text",
    source: str = "source",
    most_copies: int = 3,
    seed: int = 17,
) -> DataFrame:
    """How often each document appears in the mix.

    Returns (``doc_id``, ``source``, size, source_size, target, copies) with one
    row per distinct (id, source, size); size counts the words of the text.
    Repeated rows share one row here, whose copies hold for each of them; the
    source's size counts them all.  A null text has size 0, a null source is a
    source of its own, and a document of size 0 can still be emitted.  An empty
    table gives an empty mix.  The same rows and seed give the same mix.

    ``weights`` has one row per source with its weight; without it, sources
    weigh 1, 2, 3, repeating.
    """
    rows = documents.select(F.col(doc_id).alias("id"), F.col(source).alias("source"), n_words(text).alias("size"))
    sized = stored(rows.groupBy("source", "size", "id").agg(F.count(F.lit(1)).alias("rows")), "mixing-sizes")
    sizes = sized.groupBy("source").agg(F.sum(F.col("size") * F.col("rows")).alias("source_size"))
    given = weights.select(F.col(source).alias("source"), "weight") if weights is not None else cyclic_weights(sizes)
    targets = source_targets(sizes, given, most_copies=most_copies)

    placed = global_positions(sized, ["source", "size", "id"], "place")
    first = placed.groupBy("source").agg(F.min("place").alias("first"))
    plan = first.join(targets, first["source"].eqNullSafe(targets["source"])).select(
        first["source"].alias("from"), "first", "source_size", "target"
    )
    # Positions and rates are kept as whole billionths, so no rounding adds a copy.
    unit = 1_000_000_000
    rate = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size") * unit)).otherwise(0)
    plan = plan.withColumns({
        "rate": rate.cast("decimal(20,0)"),
        "shift": F.pmod(F.xxhash64("from", F.lit(seed)), F.lit(unit)).cast("decimal(20,0)"),
    })
    before = (F.col("place") - F.col("first")).cast("decimal(18,0)")

    def copies(shift: Column) -> Column:
        """Integers that the document's interval crosses, once the offset is added."""
        ends = [F.floor((end * F.col("rate") + shift.cast("decimal(20,0)")) / F.lit(unit)) for end in (before, before + 1)]
        return (ends[1] - ends[0]).cast("long")

    drawn = placed.join(plan, placed["source"].eqNullSafe(plan["from"]))
    # A few long documents can carry a small source past its target.  So several offsets, evenly
    # spread from the random one, are tried on the sizes alone, and the nearest total wins.
    offsets = [F.pmod(F.col("shift") + F.lit(step * unit // _OFFSETS), F.lit(unit)) for step in range(_OFFSETS)]
    misses = [
        F.struct(
            F.abs(F.sum(F.col("size") * F.col("rows") * copies(offset)) - F.first("target")).alias("miss"),
            F.first(offset).cast("long").alias("offset"),
        )
        for offset in offsets
    ]
    best = drawn.groupBy("from").agg(F.array_min(F.array(*misses))["offset"].alias("offset")).withColumnRenamed("from", "of")
    return drawn.join(best, F.col("from").eqNullSafe(F.col("of"))).select(
        F.col("id").alias(doc_id),
        F.col("source").alias(source),
        "size",
        "source_size",
        "target",
        copies(F.col("offset")).alias("copies"),
    )


def emit_mix(documents: DataFrame, mix: DataFrame, *, doc_id: str = "doc_id", text: str = "text", source: str = "source") -> DataFrame:
    """The documents of a mix, each repeated as often as the mix says, with their own columns."""
    rows = documents.select(
        F.struct("*").alias("row"), F.col(doc_id).alias("id"), F.col(source).alias("from"), n_words(text).alias("words")
    )
    chosen = mix.where("copies > 0").select(
        F.col(doc_id).alias("mix_id"), F.col(source).alias("mix_source"), F.col("size").alias("mix_size"), "copies"
    )
    same = (
        F.col("id").eqNullSafe(F.col("mix_id"))
        & F.col("from").eqNullSafe(F.col("mix_source"))
        & (F.col("words") == F.col("mix_size"))
    )
    repeated = rows.join(chosen, same).select("row", F.explode(F.sequence(F.lit(1).cast("long"), F.col("copies"))))
    return repeated.select("row.*")
