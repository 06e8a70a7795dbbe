"""Scoring texts with a log-bilinear language model trained on the corpus itself.

The model predicts each token from the one before.  Frequent words are symbols
of their own; all other words fall into classes by their last two bytes, which
tell endings and so languages apart.  A word of a class has its smoothed share
of the class, so the probabilities of all words add up to one.

What training needs is how often one symbol follows another.  Spark counts that
over all training texts; the table is as small for any corpus.  The model is
then fitted in numpy by noise-contrastive estimation: it learns to tell the
counted pairs from pairs whose second symbol is drawn by frequency alone.  One
matrix product gives the scores of every symbol after every other, and
normalising its rows gives the log-probabilities that scoring looks up.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorhouse.llm.texts import stored, text_blocks

_CLASSES = 64
_END = b" "  # the end of a text; no word holds a space
_LOG10 = np.log(10.0)


def _class_of(word: bytes) -> int:
    return zlib.crc32(word[-2:]) % _CLASSES


def _tokens(text: bytes | None) -> list[bytes]:
    """Words with ASCII letters in lower case, then the end token."""
    return [*(text or b"").lower().split(), _END]


def word_counts(texts: DataFrame) -> DataFrame:
    """Count the tokens of ``text`` (binary) over all rows: (word, class, n)."""

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[bytes] = Counter()

        def rows() -> pa.RecordBatch:
            words = list(counts)
            return pa.RecordBatch.from_arrays(
                [pa.array(words, pa.binary()), pa.array(map(_class_of, words), pa.int32()), pa.array(counts.values(), pa.int64())],
                ["word", "class", "n"],
            )

        for block in text_blocks(batches, "text"):
            for text in block.column("text").to_pylist():
                counts.update(_tokens(text))
            if len(counts) > 400_000:
                yield rows()
                counts.clear()
        yield rows()

    return texts.mapInArrow(count, "word binary, class int, n bigint").groupBy("word", "class").agg(F.sum("n").alias("n"))


class _Symbols:
    """Maps tokens to symbols: frequent words first, then the classes."""

    def __init__(self, frequent: list[bytes]) -> None:
        self.own = {word: i for i, word in enumerate(frequent)}
        self.size = len(frequent) + _CLASSES

    def __getitem__(self, word: bytes) -> int:
        found = self.own.get(word)
        return len(self.own) + _class_of(word) if found is None else found


def following_counts(texts: DataFrame, frequent: list[bytes]) -> np.ndarray:
    """How often each symbol follows each other one, over all texts."""
    size = _Symbols(frequent).size

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        symbols, known = _Symbols(frequent), {}
        table = np.zeros(size * size, np.int64)
        for block in text_blocks(batches, "text"):
            tokens = [_END]
            for text in block.column("text").to_pylist():
                tokens += _tokens(text)
            known = known if len(known) < 300_000 else {}
            known.update((word, symbols[word]) for word in set(tokens).difference(known))
            ids = np.fromiter(map(known.__getitem__, tokens), np.int64, len(tokens))
            table += np.bincount(ids[:-1] * size + ids[1:], minlength=size * size)
        filled = np.flatnonzero(table.reshape(size, size).any(axis=1))
        rows = [table[i * size : (i + 1) * size].tobytes() for i in filled]
        yield pa.RecordBatch.from_arrays([pa.array(filled, pa.int32()), pa.array(rows, pa.binary())], ["symbol", "following"])

    def add(rows: pa.Table) -> pa.Table:
        total = sum(np.frombuffer(row.as_py(), np.int64) for row in rows.column("following"))
        return pa.table({"symbol": rows.column("symbol")[:1], "following": pa.array([total.tobytes()], pa.binary())})

    schema = "symbol int, following binary"
    table = np.zeros((size, size))
    for row in texts.mapInArrow(count, schema).groupBy("symbol").applyInArrow(add, schema).collect():
        table[row.symbol] = np.frombuffer(row.following, np.int64)
    return table


def fit_log_bilinear(following: np.ndarray, *, width: int = 32, noise: int = 8, steps: int = 250, seed: int = 5) -> np.ndarray:
    """Fit the model by noise-contrastive estimation; returns natural log-probabilities [symbol, next].

    The table holds all pairs of the corpus, so each step uses the exact
    expectation of the objective over data and noise rather than samples.
    """
    rng = np.random.default_rng(seed)
    size = len(following)
    total = max(following.sum(), 1.0)
    pairs = following / total
    share = (following.sum(axis=0) + 0.5) / (total + 0.5 * size)
    contrast = np.log(noise * share)
    expected_noise = noise * pairs.sum(axis=1, keepdims=True) * share
    # Context vectors, word vectors and word biases; Adam's two moments for each.
    parts = [rng.normal(0, 0.1, (size, width)), rng.normal(0, 0.1, (size, width)), np.log(share)]
    moments = [(np.zeros_like(part), np.zeros_like(part)) for part in parts]
    for step in range(1, steps + 1):
        contexts, words, bias = parts
        is_data = 1 / (1 + np.exp(np.clip(contrast - (contexts @ words.T + bias), -50, 50)))
        pull = pairs * (1 - is_data) - expected_noise * is_data
        for part, (first, second), gradient in zip(parts, moments, (pull @ words, pull.T @ contexts, pull.sum(axis=0)), strict=True):
            first += 0.1 * (gradient - first)
            second += 0.01 * (gradient**2 - second)
            part += 0.05 * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.99**step)) + 1e-9)
    contexts, words, bias = parts
    scores = contexts @ words.T + bias
    scores -= scores.max(axis=1, keepdims=True)
    return scores - np.log(np.exp(scores).sum(axis=1, keepdims=True))


def score_texts(
    documents: DataFrame,
    training: Column,
    *,
    doc_id: str = "doc_id",
    text: str = "text",
    n_symbols: int = 512,
    table_size: int = 100_000,
) -> DataFrame:
    """Learn from the rows where ``training`` holds, and score all rows.

    Returns one row per input row: ``doc_id``, trained (it was learnt from),
    n_tokens, n_known (tokens seen in training), train_tokens, base_score (log10
    probability of the text by smoothed word frequency alone) and score (by the
    model).  A null text counts as empty and has its end token only.  Where
    ``training`` is null the row is not learnt from.  Repeated rows are counted
    and scored each.  An empty table gives no rows; without training rows every
    word is unseen.  Other columns are not read.

    The counts of the ``table_size`` most frequent words are broadcast.  All
    rarer words are joined with their counts.
    """
    context = documents.sparkSession.sparkContext
    rows = documents.select(
        F.col(doc_id).alias("id"), F.coalesce(training, F.lit(False)).alias("trained"), F.col(text).cast("binary").alias("text")
    )
    learnt = rows.where("trained").select("text")
    counts = stored(word_counts(learnt), "lm-words")
    classes = {row["class"]: row for row in counts.groupBy("class").agg(F.sum("n").alias("n"), F.count(F.lit(1)).alias("kinds")).collect()}
    total, kinds = sum(row.n for row in classes.values()), sum(row.kinds for row in classes.values())
    top = counts.orderBy(F.desc("n"), "word").limit(table_size).collect()
    frequent = [bytes(row.word) for row in top[:n_symbols]]
    log_next = fit_log_bilinear(following_counts(learnt, frequent)) / _LOG10

    # What is left in each class once the frequent words are symbols of their own.
    class_n = np.array([classes[i].n if i in classes else 0 for i in range(_CLASSES)], float)
    class_kinds = np.array([classes[i].kinds if i in classes else 0 for i in range(_CLASSES)], float)
    for row in top[:n_symbols]:
        class_n[row["class"]] -= row.n
        class_kinds[row["class"]] -= 1
    class_mass = class_n + 0.5 * (class_kinds + 1)
    mass = total + 0.5 * (kinds + 1)
    shared = context.broadcast((frequent, log_next, class_mass, {bytes(row.word): row.n for row in top}))

    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, table, masses, known = shared.value
        symbols = _Symbols(own)
        # Per word: its symbol, whether its count is known here, and its two log-shares.
        facts: dict[bytes, int] = {}
        symbol = np.empty(0, np.int64)
        base = within = np.empty(0)
        listed = np.empty(0, bool)

        def learn(words: list[bytes]) -> None:
            nonlocal symbol, base, within, listed
            found = np.array([known.get(word, -1) for word in words], float)
            signs = np.array([symbols[word] for word in words], np.int64)
            here = found >= 0
            count = np.where(here, found, 0) + 0.5
            in_class = signs >= len(own)
            share = np.where(in_class, np.log10(count / masses[np.maximum(signs - len(own), 0)]), 0.0)
            facts.update(zip(words, range(len(facts), len(facts) + len(words)), strict=True))
            symbol, listed = np.concatenate([symbol, signs]), np.concatenate([listed, here])
            base = np.concatenate([base, np.where(here, np.log10(count / mass), 0.0)])
            within = np.concatenate([within, np.where(here, share, 0.0)])

        learn([_END])
        for block in text_blocks(batches, "text"):
            texts = [_tokens(text) for text in block.column("text").to_pylist()]
            if len(facts) > 400_000:
                facts.clear()
                symbol, base, within, listed = symbol[:0], base[:0], within[:0], listed[:0]
            learn(list(set().union([_END], *texts).difference(facts)))
            sizes = np.array([len(tokens) for tokens in texts])
            tokens = [token for part in texts for token in part]
            at = np.fromiter(map(facts.__getitem__, tokens), np.int64, len(tokens))
            starts = np.concatenate([[0], np.cumsum(sizes)[:-1]])
            signs = symbol[at]
            before = np.concatenate([signs[:1], signs[:-1]])
            before[starts] = symbol[facts[_END]]
            rare = np.flatnonzero(~listed[at])
            offsets = np.searchsorted(rare, np.concatenate([starts, [len(tokens)]])).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [
                    block.column("id"), block.column("trained"), pa.array(sizes, pa.int64()),
                    pa.array(np.add.reduceat(listed[at].astype(np.int64), starts), pa.int64()),
                    pa.array(np.add.reduceat(base[at], starts)),
                    pa.array(np.add.reduceat(within[at] + table[before, signs], starts)),
                    pa.ListArray.from_arrays(pa.array(offsets), pa.StructArray.from_arrays(
                        [pa.array([tokens[i] for i in rare], pa.binary()), pa.array(signs[rare] - len(own), pa.int32())],
                        ["word", "class"],
                    )),
                ],
                ["id", "trained", "n_tokens", "n_known", "base_score", "score", "rare"],
            )

    kind = rows.schema["id"].dataType.simpleString()
    scored = rows.mapInArrow(
        score,
        f"id {kind}, trained boolean, n_tokens bigint, n_known bigint, base_score double, score double, rare array<struct<word:binary,class:int>>",
    )
    partial = stored(scored.withColumn("row", F.monotonically_increasing_id()), "lm-scores")
    class_masses = F.array(*[F.lit(float(value)) for value in class_mass])
    words = partial.select("row", F.inline("rare")).join(counts.select("word", "n"), "word", "left")
    count = F.coalesce("n", F.lit(0)) + 0.5
    rest = words.groupBy("row").agg(
        F.count("n").alias("more_known"),
        F.sum(F.log10(count / F.lit(mass))).alias("more_base"),
        F.sum(F.log10(count / F.get(class_masses, F.col("class")))).alias("more_score"),
    )
    return partial.join(rest, "row", "left").select(
        F.col("id").alias(doc_id),
        "trained",
        "n_tokens",
        (F.col("n_known") + F.coalesce("more_known", F.lit(0))).alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"),
        (F.col("base_score") + F.coalesce("more_base", F.lit(0.0))).alias("base_score"),
        (F.col("score") + F.coalesce("more_score", F.lit(0.0))).alias("score"),
    )
