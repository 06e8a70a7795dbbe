"""How far the vocabulary of each source departs from its language, and from each other source.

Most of the work is counting terms, and most terms never reach the result.  So
terms are counted by a digest of fixed width, and their text is looked up late:

1. Every task counts its own terms.  Only digests and counts are shuffled.
2. For the digests frequent enough to be kept, the smallest and the largest text
   behind each are compared.  If they differ, several terms share the digest;
   it is split, which means these terms are counted again by their text.
3. The text of other terms is joined back only for the rows of the result.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sensorhouse.llm.texts import stored, text_blocks, whole

# Terms are runs of letters: A-Z and everything beyond ASCII.  This maps other ASCII characters to spaces, and A-Z to a-z.
_LETTERS = bytes(code if code >= 0x80 else ord(chr(code).lower()) if chr(code).isalpha() else 0x20 for code in range(256))

_SCALE = 1_000_000_000


def terms_of_tasks(texts: DataFrame, most_terms: int = 1_000_000, most_bytes: int = 1 << 26) -> DataFrame:
    """The different terms of each task, as a column ``term``; memory is bounded as in :func:`count_terms`."""

    def list_terms(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: set[bytes] = set()
        read = 0
        for block in text_blocks(batches, "text"):
            for text in block.column("text").to_pylist():
                found.update(text.translate(_LETTERS).split())
                read += len(text)
            if read > most_bytes or len(found) > most_terms:
                yield pa.RecordBatch.from_arrays([pa.array(found, pa.binary())], ["term"])
                found, read = set(), 0
        yield pa.RecordBatch.from_arrays([pa.array(found, pa.binary())], ["term"])

    rows = texts.select(F.col("text").cast("binary").alias("text")).mapInArrow(list_terms, "term binary")
    return rows.select(F.col("term").cast("string").alias("term"))


def count_terms(texts: DataFrame, most_terms: int = 600_000, most_bytes: int = 1 << 26) -> DataFrame:
    """Count terms by (lang, source) within each task: (lang, source, term, n, n_documents).

    A task hands on its counts whenever it holds ``most_terms`` terms or has read
    ``most_bytes`` since, so its memory stays bounded and a term can have several rows.
    """

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        uses: defaultdict[tuple, Counter[bytes]] = defaultdict(Counter)
        documents: defaultdict[tuple, Counter[bytes]] = defaultdict(Counter)
        read = 0

        def counted() -> Iterator[pa.RecordBatch]:
            for (lang, source), found in documents.items():
                n = len(found)
                yield pa.RecordBatch.from_arrays(
                    [pa.repeat(lang, n), pa.repeat(source, n), pa.array(found.keys(), pa.binary()),
                     pa.array([uses[lang, source][term] for term in found], pa.int64()), pa.array(found.values(), pa.int64())],
                    ["lang", "source", "term", "n", "n_documents"],
                )

        for block in text_blocks(batches, "text"):
            for lang, source, text in zip(*(block.column(name).to_pylist() for name in ("lang", "source", "text")), strict=True):
                terms = text.translate(_LETTERS).split()
                uses[lang, source].update(terms)
                documents[lang, source].update(set(terms))
                read += len(text)
            if read > most_bytes or sum(map(len, documents.values())) > most_terms:
                yield from counted()
                uses.clear()
                documents.clear()
                read = 0
        yield from counted()

    rows = texts.select("lang", "source", F.col("text").cast("binary").alias("text"))
    counts = rows.mapInArrow(count, "lang string, source string, term binary, n bigint, n_documents bigint")
    return counts.withColumn("term", F.col("term").cast("string"))


def _frequent(counts: DataFrame, key: str, least_documents: int) -> DataFrame:
    """Terms in enough documents of their language, with their count in each source that has them."""
    by_source = counts.repartition("lang", key).groupBy("lang", key, "source").agg(F.sum("n").alias("n"), F.sum("n_documents").alias("n_documents"))
    terms = by_source.groupBy("lang", key).agg(
        F.sum("n_documents").alias("n_documents"), F.sum("n").alias("n"), F.collect_list(F.struct("source", "n")).alias("sources")
    )
    return terms.where(F.col("n_documents") >= least_documents).drop("n_documents")


def kept_terms(texts: DataFrame, least_documents: int, digest: Callable[[str], Column]) -> tuple[DataFrame, DataFrame]:
    """The terms in at least ``least_documents`` documents of a language, and the texts of their digests.

    The terms are (lang, digest, term, n, sources): term is null unless the
    digest had to be split.  The texts are (digest, first, last).
    """
    counts = count_terms(texts).withColumn("digest", digest("term"))
    frequent = stored(_frequent(counts.drop("term"), "digest", least_documents), "term-counts")
    by_task = terms_of_tasks(texts).withColumn("digest", digest("term"))
    spelled = by_task.join(frequent.select("digest").distinct(), "digest", "left_semi").groupBy("digest")
    spelled = stored(spelled.agg(F.min("term").alias("first"), F.max("term").alias("last")), "term-texts")

    shared = stored(spelled.where("first < last").select("digest"), "split-digests")  # nearly always empty
    split = _frequent(counts.join(shared, "digest", "left_semi"), "term", least_documents)
    terms = frequent.join(shared, "digest", "left_anti").withColumn("term", F.lit(None).cast("string"))
    return terms.unionByName(split.withColumn("digest", digest("term"))), spelled


def _share(n: str, total: str, n_terms: str) -> Column:
    """The smoothed share of a term in all terms, in units of 1e-9, plus one."""
    return F.expr(f"1 + (cast({_SCALE} as decimal(10, 0)) * ({n} + 2)) div ({total} + 2 * {n_terms})")


def _pair_sums(measured: DataFrame) -> DataFrame:
    """Sum the divergence of every two sources of a language over all its terms: (lang, source_no, other_no, value).

    ``measured`` has one row per term: lang, absent (the share that a term has in
    each source without it) and found (the sources that have it: no, p).
    """

    def add_up(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            langs = np.array(batch.column("lang").to_pylist(), object)
            for lang in set(langs):
                rows = batch.filter(pa.array(langs == lang))
                absent = np.array(rows.column("absent")[0].as_py(), np.int64)
                total = sums.setdefault(lang, np.zeros((len(absent), len(absent)), np.int64))
                step = max(1, (1 << 20) // len(absent))
                for at in range(0, rows.num_rows, step):
                    found = rows.column("found").slice(at, step)
                    entries = found.flatten()
                    shares = np.tile(absent, (len(found), 1))
                    term = np.repeat(np.arange(len(found)), found.value_lengths().to_numpy())
                    shares[term, entries.field("no").to_numpy()] = entries.field("p").to_numpy()
                    for no in range(len(absent) - 1):
                        own, others = shares[:, no : no + 1], shares[:, no + 1 :]
                        total[no, no + 1 :] += ((own - others) ** 2 // (own + others)).sum(axis=0)
        for lang, total in sums.items():
            no, other = np.nonzero(total)
            value = total[no, other]
            yield pa.RecordBatch.from_arrays(
                [pa.repeat(lang, 2 * len(no)), *(pa.array(np.concatenate(both)) for both in ((no, other), (other, no), (value, value)))],
                ["lang", "source_no", "other_no", "value"],
            )

    partial = measured.select("lang", "absent", "found").mapInArrow(add_up, "lang string, source_no bigint, other_no bigint, value bigint")
    return partial.groupBy("lang", "source_no", "other_no").agg(F.sum("value").alias("value"))


def audit_sources(
    documents: DataFrame,
    *,
    lang: str = "lang",
    source: str = "source",
    text: str = "text",
    least_documents: int = 10,
    top_terms: int = 10,
    digest: Callable[[str], Column] = F.xxhash64,
) -> DataFrame:
    """Compare the terms of every source with its language, and with the language's other sources.

    Only terms in at least ``least_documents`` documents of the language count.
    A term's share p in a source is smoothed, so that absent terms have one too.
    Two shares p and q diverge by (p - q)^2 / (p + q), rounded down.

    Returns (``lang``, ``source``, part, item, value, rank), largest value first:

    - part ``pair``: each other source of the language, with the divergence summed over all terms;
    - part ``term``: the ``top_terms`` terms that the source uses more than its
      language does and that diverge most from it.

    A null text, language or source counts as empty, and repeated rows are counted
    each.  A source without terms still has its pairs, the only source of a
    language has none, and an empty table gives no rows.  A long text is counted
    whole, in one task.  Other input columns are not read, so their names cannot
    clash.  Memory grows with the square of a language's sources, as the result does.
    """
    texts = documents.select(whole(lang).alias("lang"), whole(source).alias("source"), whole(text).alias("text"))
    terms, spelled = kept_terms(texts, least_documents, digest)
    terms = stored(terms, "kept-terms")

    # One row per source: its number in the language, and what its shares are computed from.
    per_lang = terms.groupBy("lang").agg(F.count("*").alias("n_terms"), F.sum("n").alias("lang_total"))
    found = terms.select("lang", "digest", "term", F.col("n").alias("lang_n"), F.inline("sources"))
    totals = found.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    sources = texts.select("lang", "source").distinct().join(per_lang, "lang", "left").join(totals, ["lang", "source"], "left")
    number = F.row_number().over(Window.partitionBy("lang").orderBy("source")) - 1
    sources = stored(sources.fillna(0, ["n_terms", "lang_total", "total"]).withColumn("no", number), "sources")

    measured = found.join(sources, ["lang", "source"]).withColumns({
        "p": _share("n", "total", "n_terms"), "q": _share("lang_n", "lang_total", "n_terms"),
    })
    by_no = F.array_sort(F.collect_list(F.struct("no", F.when(F.col("n_terms") > 0, _share("0", "total", "n_terms")).alias("p"), "source")))
    lists = sources.groupBy("lang").agg(by_no.alias("sources"))
    absent = lists.select("lang", F.col("sources.p").alias("absent"))
    by_term = measured.groupBy("lang", "digest", "term").agg(F.collect_list(F.struct("no", "p")).alias("found"))
    sums = _pair_sums(by_term.join(absent, "lang"))
    pairs = lists.select("lang", "sources", F.inline("sources").alias("source_no", "p", "source")).drop("p")
    pairs = pairs.select("lang", "source", "source_no", F.inline("sources").alias("other_no", "p", "item")).where("source_no != other_no")
    pairs = pairs.join(sums, ["lang", "source_no", "other_no"], "left").select(
        "lang", "source", F.lit("pair").alias("part"), "item", F.coalesce("value", F.lit(0)).alias("value")
    )

    # The last value that can still be listed is found without texts, which are then joined to the rest to order ties.
    over = measured.where("p > q").select("lang", "source", "digest", "term", F.expr("(p - q) * (p - q) div (p + q)").alias("value"))
    group = Window.partitionBy("lang", "source")
    place = F.row_number().over(group.orderBy(F.desc("value")))
    least = over.select("lang", "source", "value", place.alias("place")).where(F.col("place") <= top_terms)
    least = least.groupBy("lang", "source").agg(F.min("value").alias("least"))
    top = over.join(least, ["lang", "source"]).where("value >= least").join(spelled, "digest", "left")
    top = top.select("lang", "source", F.lit("term").alias("part"), F.coalesce("term", "first").alias("item"), "value")
    rank = F.row_number().over(group.orderBy(F.desc("value"), "item"))
    top = top.withColumn("rank", rank).where(F.col("rank") <= top_terms)
    ranked = pairs.withColumn("rank", rank).unionByName(top)
    return ranked.withColumnsRenamed({"lang": lang, "source": source})
