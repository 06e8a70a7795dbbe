"""Best-fit packing: plans against an exhaustive search, pieces against the tokenizer, on small made-up input."""

import os
import random
from array import array
from collections import Counter, defaultdict
from functools import lru_cache

import pytest
from tokenizers import Tokenizer

from sensorhouse.llm.best_fit import _Lengths, cut_documents, fixed_sequences, pack_best_fit, plan_sequences

WORD_VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def _fewest(items: tuple[int, ...], capacity: int) -> int:
    """The fewest sequences for ``items``, by trying every way to fill the one with the longest item."""

    @lru_cache(maxsize=None)
    def fewest(left: tuple[int, ...]) -> int:
        if not left:
            return 0
        fills = {()}
        for i in range(1, len(left)):
            fills |= {(*fill, i) for fill in fills if left[0] + sum(left[j] for j in fill) + left[i] <= capacity}
        return 1 + min(fewest(tuple(item for j, item in enumerate(left) if j and j not in fill)) for fill in fills)

    return fewest(tuple(sorted(items, reverse=True)))


def _placed(plans) -> Counter:
    return Counter({length: n for length, n in sum((Counter({one: each * times for one, each in contents}) for contents, times in plans), Counter()).items()})


def test_fixed_sequences_never_cost_a_sequence():
    rng = random.Random(2)
    fixed_any = 0
    for _ in range(400):
        capacity = rng.randint(5, 30)
        items = [rng.randint(rng.choice([1, capacity // 4 + 1]), capacity) for _ in range(rng.randint(1, 9))]
        lengths = _Lengths(Counter(items))
        fixed = list(fixed_sequences(lengths, capacity))
        rest = tuple(lengths.left.elements())
        assert _placed(fixed) + lengths.left == Counter(items)
        assert sum(times for _, times in fixed) + _fewest(rest, capacity) == _fewest(tuple(items), capacity), (items, capacity)
        fixed_any += bool(fixed)
    assert fixed_any > 200


def test_plans_hold_every_piece_and_stay_close_to_the_fewest():
    rng = random.Random(3)
    for _ in range(200):
        capacity = rng.randint(5, 30)
        items = Counter(rng.randint(1, capacity) for _ in range(rng.randint(0, 9)))
        plans = plan_sequences(items, capacity)
        assert _placed(plans) == items
        assert all(sum(length * each for length, each in contents) <= capacity for contents, _ in plans)
        assert sum(times for _, times in plans) <= 11 / 9 * _fewest(tuple(items.elements()), capacity) + 1


def test_a_large_corpus_is_planned_by_its_histogram():
    rng = random.Random(4)
    counts = {length: rng.randint(1, 10**9) for length in range(1, 2049)}
    plans = plan_sequences(counts, 2048)
    sequences = sum(times for _, times in plans)
    least = max(-(-sum(length * n for length, n in counts.items()) // 2048), sum(n for length, n in counts.items() if length > 1024))
    assert _placed(plans) == counts
    assert sequences <= 1.01 * least


def test_packed_pieces_fill_sequences_without_gaps(spark):
    rng = random.Random(5)
    rows = [(i, rng.choice([7, 7, 7, 64, rng.randint(1, 64)]), "old") for i in range(3_000)]
    items = spark.createDataFrame(rows, "item long, length int, offset string").repartition(5)
    packed = pack_best_fit(items.union(items.limit(0)), 64).collect()
    assert sorted((row["item"], row["length"]) for row in packed) == sorted(row[:2] for row in rows)
    sequences = defaultdict(list)
    for row in packed:
        sequences[row["sequence_id"]].append((row["offset"], row["length"]))
    for places in sequences.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 64
    assert len(sequences) == sum(times for _, times in plan_sequences(Counter(row[1] for row in rows), 64))


@pytest.mark.parametrize("length", [None, 0, 65, -1])
def test_lengths_that_fit_no_sequence_are_refused(spark, length):
    with pytest.raises(ValueError):
        pack_best_fit(spark.createDataFrame([(1,), (length,)], "length int"), 64)


def test_documents_are_cut_only_beyond_a_sequence(spark):
    texts = [None, "", " \n", "It's one.", "Hi<|endoftext|> there\x1c?\x1c!  x \n\n y ", "élan École é", "w1 w2, " * 40, "long" * 5_000, "It's one.", "a|b | || c"]
    rows = [(i if i else None, text, 0) for i, text in enumerate(texts)]
    cut = cut_documents(spark.createDataFrame(rows, "doc_id long, text string, piece int").repartition(2), WORD_VOCABULARY, longest=50).collect()
    tokenizer = Tokenizer.from_file(WORD_VOCABULARY)
    expected = []
    for doc_id, text, _ in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        expected += [(doc_id, i, 50 * i, len(ids[50 * i : 50 * i + 50]), ids[50 * i : 50 * i + 50]) for i in range(-(-len(ids) // 50))]
    found = [(row.doc_id, row.piece, row.start, row["length"], array("I", bytes(row.tokens)).tolist()) for row in cut]
    assert sorted(found, key=repr) == sorted(expected, key=repr)


def test_empty_table_has_no_sequences(spark):
    cut = cut_documents(spark.createDataFrame([], "doc_id long, text string"), WORD_VOCABULARY)
    assert pack_best_fit(cut, 2048).count() == 0
