"""Quality rules as a ledger of failure bits.

Every rule is evaluated once per document.  The ledger keeps the measurements
and one 64-bit number whose bits say which rules failed.  A policy is a named
set of rules, so changing a policy, comparing versions and measuring what a
single rule removes all work on the ledger and never read a text again.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorhouse.llm.texts import BREAKS, whole, words
from sensorhouse.operators.barriers import fence

# Each rule fails a document when its condition holds over the measurements.
# A rule's place in this list is its bit: add new rules at the end.
RULES: tuple[tuple[str, str], ...] = (
    ("few_words", "n_words < 50"),
    ("repeated_windows", "100 * n_repeat_words > 50 * n_words"),
    ("many_symbols", "10 * n_symbols > n_words"),
    ("repeated_lines", "2 * n_dup_lines > n_lines"),
    ("shouting", "10 * n_upper > 3 * word_chars"),
    ("word_length", "word_chars < 2 * n_words or word_chars > 20 * n_words"),
)


@dataclass(frozen=True)
class Policy:
    """A version of the filter: the rules whose failure rejects a document."""

    version: str
    rules: tuple[str, ...]

    @property
    def mask(self) -> int:
        names = [name for name, _ in RULES]
        return sum(1 << names.index(rule) for rule in self.rules)


BASE = Policy("base", ("few_words", "repeated_windows"))
STRICT = Policy("strict", tuple(name for name, _ in RULES))

MEASURES = ("n_words", "word_chars", "n_symbols", "n_upper", "n_lines", "n_dup_lines", "n_repeat_words")


def measured(documents: DataFrame, text: str = "text") -> DataFrame:
    """Add the column ``measures``, a struct of everything the rules look at.

    The input row travels in a struct meanwhile, so no input column can clash
    with a temporary one.  The steps are separate projections because each one
    uses the arrays of the step before more than once.
    """
    rows = documents.select(F.struct("*").alias("row"), whole(text).alias("text"))
    cut = rows.select(
        "row",
        "text",
        words("text").alias("words"),
        F.filter(F.split("text", "\n"), lambda line: F.regexp_like(line, F.lit(f"[^{BREAKS}]"))).alias("lines"),
    )
    windows = cut.withColumn(
        "windows",
        F.when(
            F.size("words") > 2,
            F.transform(
                F.sequence(F.lit(0), F.size("words") - 3),
                lambda i: F.xxhash64(F.get("words", i), F.get("words", i + 1), F.get("words", i + 2)),
            ),
        ).otherwise(F.array().cast("array<bigint>")),
    )
    # Windows of equal hash become neighbours; only texts that repeat one are sorted.
    ordered = windows.withColumn(
        "ordered",
        F.when(
            F.size(F.array_distinct("windows")) < F.size("windows"),
            F.sort_array(F.transform("windows", lambda value, i: F.struct(value.alias("value"), i.alias("at")))),
        ).otherwise(F.array().cast("array<struct<value:bigint,at:int>>")),
    )
    repeated = F.flatten(
        F.zip_with(
            F.col("ordered"),
            F.slice("ordered", F.lit(2), F.greatest(F.size("ordered") - 1, F.lit(0))),
            lambda one, other: F.when(
                one["value"] == other["value"],
                F.array(*[side["at"] + step for side in (one, other) for step in range(3)]),
            ).otherwise(F.array().cast("array<int>")),
        )
    )
    joined = F.length("text") - F.regexp_count("text", F.lit(f"[{BREAKS}]"))
    measures = {
        "n_words": F.size("words"),
        "word_chars": joined,
        "n_symbols": F.regexp_count("text", F.lit(r"[#*$%&|<>]")),
        "n_upper": F.regexp_count("text", F.lit(r"\p{Lu}")),
        "n_lines": F.size("lines"),
        "n_dup_lines": F.size("lines") - F.size(F.array_distinct("lines")),
        "n_repeat_words": F.size(F.array_distinct(repeated)),
    }
    return ordered.select("row.*", F.struct(*[measures[name].cast("long").alias(name) for name in MEASURES]).alias("measures"))


def quality_ledger(documents: DataFrame, text: str = "text") -> DataFrame:
    """The documents with ``measures`` and ``failures``, the bits of the rules each one fails.

    A null or empty text has no words and fails ``few_words``.  Repeated rows
    are judged each, an empty table gives an empty ledger, and input columns
    named like the two new ones are replaced.
    """
    plain = documents.drop("measures", "failures")
    bits = [
        F.when(F.expr(_over_measures(condition)), F.lit(1 << bit)).otherwise(F.lit(0)).cast("long")
        for bit, (_, condition) in enumerate(RULES)
    ]
    failures = bits[0]
    for bit in bits[1:]:
        failures = failures.bitwiseOR(bit)
    # Without the fences, a filter on the failures would be pushed down as one huge expression.
    return fence(fence(measured(plain, text)).withColumn("failures", failures))


def _over_measures(condition: str) -> str:
    return " ".join(f"measures.{word}" if word in MEASURES else word for word in condition.split())


def passes(policy: Policy) -> Column:
    """True where the ledger's ``failures`` hold none of the policy's rules."""
    return F.col("failures").bitwiseAND(F.lit(policy.mask).cast("long")) == 0


def ablations(ledger: DataFrame, policy: Policy) -> DataFrame:
    """What each rule of a policy rejects: in all, and alone (kept if the rule were dropped).

    The ledger shrinks to one row per pattern of failure bits first.
    """
    patterns = ledger.groupBy(F.col("failures").bitwiseAND(F.lit(policy.mask).cast("long")).alias("bits")).count()
    rules = [
        F.struct(F.lit(name).alias("rule"), F.lit(1 << bit).cast("long").alias("bit"))
        for bit, (name, _) in enumerate(RULES)
        if name in policy.rules
    ]
    exploded = patterns.select("bits", "count", F.inline(F.array(*rules)))
    return exploded.groupBy("rule").agg(
        F.coalesce(F.sum(F.when(F.col("bits").bitwiseAND(F.col("bit")) != 0, F.col("count"))), F.lit(0)).alias("rejected"),
        F.coalesce(F.sum(F.when(F.col("bits") == F.col("bit"), F.col("count"))), F.lit(0)).alias("rejected_alone"),
    ).withColumn("policy", F.lit(policy.version))
