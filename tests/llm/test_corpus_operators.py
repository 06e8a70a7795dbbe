"""Corpus operators against plain-Python statements of the same results, on small made-up rows."""

import hashlib
import os
import random
import re
import zlib
from array import array
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from sensorhouse.llm import (
    line_dedup,
    lm_scoring,
    mixing,
    near_duplicates,
    neighbours,
    packing,
    preferences,
    quality,
    token_counts,
    warc,
)
from sensorhouse.session import new_run_folder

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, source string, n_words long, row string"


def _texts() -> list[str | None]:
    rng = random.Random(4)
    vocabulary = ["stone", "river,", "Light", "élan", "the", "of", "a.", "under", "It's", "42", "north!", "wind"] + [f"w{i}" for i in range(150)]
    passages = [" ".join(rng.choices(vocabulary, k=rng.randint(3, 120))) for _ in range(25)]
    texts = ["\n".join(rng.choices(passages, k=rng.randint(1, 5))) for _ in range(40)]
    odd = [None, "", " \t\n", "one", "ONE ", "a b a b a b " * 30, "Hi<|endoftext|> there\x1c?\x1c!  x \n\n y ", "# $ %" * 40, "long" * 5000]
    return texts + odd + texts[:3]


@pytest.fixture(scope="module")
def documents(spark):
    rows = [(i, text, None if i % 7 == 0 else f"s{i % 4}", 1, "clash") for i, text in enumerate(_texts())]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def texts():
    return {i: text or "" for i, text in enumerate(_texts())}


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def _vocabulary(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def test_token_counts_equal_the_tokenizer(documents, texts, empty):
    path = _vocabulary("word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(path)
    rows = token_counts.count_tokens(documents, path, table_size=20).collect()
    expected = {i: (len(t.encode()), len(tokenizer.encode(t, add_special_tokens=False).ids)) for i, t in texts.items()}
    assert {r.doc_id: (r.n_bytes, r.n_tokens) for r in rows} == expected
    assert token_counts.count_tokens(empty, path).count() == 0


def test_packed_pieces_give_back_every_token(documents, texts, empty):
    path = _vocabulary("byte_bpe_50k.json")
    tokenizer = Tokenizer.from_file(path)
    rows = packing.pack_documents(documents, path, sequence_length=64).collect()
    pieces = defaultdict(list)
    for row in sorted(rows, key=lambda r: r.start):
        assert row.length in {1, 2, 4, 8, 16, 32, 64} and len(row.tokens) == 4 * row.length
        pieces[row.doc_id].append(bytes(row.tokens))
    for i, text in texts.items():
        assert array("I", b"".join(pieces[i])).tolist() == [*tokenizer.encode(text, add_special_tokens=False).ids, 0]
    assert len({r.sequence_id for r in rows}) == len(rows)
    by_id = sorted(rows, key=lambda r: r.sequence_id)
    assert [r.length for r in by_id] == sorted(r.length for r in rows)
    assert packing.pack_documents(empty, path).count() == 0
    with pytest.raises(ValueError):
        packing.pack_documents(documents, path, sequence_length=1000)


def test_only_later_copies_of_chunks_are_removed(documents, texts, empty):
    chunks = {r.doc_id: r.chunks for r in line_dedup.with_chunks(documents).select("row.doc_id", "chunks").collect()}
    assert {i: "".join(c.text for c in cut) for i, cut in chunks.items()} == texts
    holders = defaultdict(set)
    for i, cut in chunks.items():
        for chunk in cut:
            if chunk.lines > 1 and len(WORD.findall(chunk.text)) >= 8:
                holders[chunk.text].add(i)
    kept = {i: "".join(c.text for c in cut if min(holders.get(c.text, {i})) == i or c.text not in holders) for i, cut in chunks.items()}
    result = line_dedup.dedup_lines(documents)
    rows = result.collect()
    assert {r.doc_id: r.text or "" for r in rows} == kept
    assert sum(r.removed_chunks for r in rows) > 0
    assert result.columns[:5] == documents.columns
    assert line_dedup.dedup_lines(empty).count() == 0


def test_neighbours_find_nine_in_ten_and_score_exactly(spark):
    rng = np.random.default_rng(3)
    vectors = rng.normal(size=(1500, 16))
    vectors[700:760] = vectors[3]
    rows = [(i, [float(x) for x in v]) for i, v in enumerate(vectors)]
    bad = [(9001, None), (9002, [0.0] * 16), (9003, [float("nan")] + [1.0] * 15), (9004, [None] + [1.0] * 15), (9005, [1.0])]
    table = spark.createDataFrame(rows + bad, "vec_id long, embedding array<double>")
    queries = table.where("vec_id % 100 = 0 or vec_id = 9001")
    found = defaultdict(list)
    for row in neighbours.nearest_neighbours(table, queries, k=10).orderBy("query_id", "rank").collect():
        found[row.query_id].append(row)
    hits = 0
    for query, hit in found.items():
        scores = vectors @ vectors[query]
        best = [i for i in np.lexsort((np.arange(len(vectors)), -scores)) if i != query][:10]
        hits += len(set(best) & {r.vec_id for r in hit})
        assert [r.rank for r in hit] == list(range(1, 11))
        assert np.allclose([r.score for r in hit], [scores[r.vec_id] for r in hit], rtol=1e-12)
    assert len(found) == 15 and hits >= 0.9 * 150
    # A vector among its own copies finds the copies with the smallest ids.
    assert [r.vec_id for r in found[700]] == [3, *range(701, 710)]
    assert neighbours.nearest_neighbours(table.limit(0), queries.limit(0)).count() == 0


def test_neighbours_are_found_in_long_files_and_tiny_tables(spark):
    rng = np.random.default_rng(8)
    vectors = rng.normal(size=(12_000, 48))
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    found = defaultdict(set)
    for row in neighbours.nearest_neighbours(table, table.where("vec_id % 300 = 0"), n_pivots=16).collect():
        found[row.query_id].add(row.vec_id)
    hits = sum(len(set(np.argsort(-(vectors @ vectors[query]))[1:21]) & hit) for query, hit in found.items())
    assert len(found) == 40 and hits >= 0.9 * 20 * 40
    tiny = table.where("vec_id < 25")
    counts = neighbours.nearest_neighbours(tiny, tiny).groupBy("query_id").count().collect()
    assert [row["count"] for row in counts] == [20] * 25


def test_model_scores_beat_word_frequencies_on_unseen_texts(spark):
    # Made-up text in which every word calls for a particular next one most of the time.
    rng = random.Random(9)
    rows = []
    for i in range(300):
        at, words = rng.randrange(40), []
        for _ in range(60):
            at = (at * 7 + 3) % 40 if rng.random() < 0.8 else rng.randrange(40)
            words.append(f"T{at}")
        rows.append((i, " ".join(words)))
    rows += [(1000, None), (1001, "never-seen")]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    scored = lm_scoring.score_texts(table, F.col("doc_id") % 5 != 1, table_size=20, n_symbols=10).collect()

    def tokens(text):
        return [*WORD.findall((text or "").lower()), " "]

    counts = Counter(token for i, text in rows if i % 5 != 1 for token in tokens(text))
    mass = sum(counts.values()) + 0.5 * (len(counts) + 1)
    for row in scored:
        own = tokens(dict(rows)[row.doc_id])
        assert (row.n_tokens, row.n_known) == (len(own), sum(token in counts for token in own))
        assert row.base_score == pytest.approx(sum(np.log10((counts[token] + 0.5) / mass) for token in own))
    unseen = [row for row in scored if not row.trained and row.doc_id < 300]
    assert sum(row.score for row in unseen) > 0.95 * sum(row.base_score for row in unseen)


def test_model_probabilities_add_up_to_one():
    following = np.random.default_rng(2).integers(0, 50, (30, 30)).astype(float)
    table = np.exp(lm_scoring.fit_log_bilinear(following, steps=50))
    assert np.allclose(table.sum(axis=1), 1)


def test_preferences_share_the_prompt_and_mark_replies(spark):
    # Made-up chat turns.
    schema = "conv_id long, turn long, role string, text string"
    good = [(1, 0, "user", "Hello"), (1, 1, "assistant", "Hi"), (1, 2, "user", "Why?"), (1, 3, "assistant", "So."), (2, 0, None, None), (3, 0, "user", "x")]
    bad = [(1, 0, "user", "Hello"), (1, 1, "assistant", "Hi"), (1, 2, "user", "Why?"), (1, 3, "assistant", "No"), (2, 0, None, None)]
    rows = preferences.format_preferences(spark.createDataFrame(good, schema), spark.createDataFrame(bad, schema)).collect()
    pairs = {row.conv_id: row for row in rows}
    assert set(pairs) == {1, 2}
    one = pairs[1]
    assert one.shared_turns == 3 and one.prompt.endswith("Why?\n") and one.prompt.count("Hello") == 1
    assert [one.chosen[s.begin : s.end] for s in one.chosen_spans] == ["So.\n"]
    assert [one.rejected[s.begin : s.end] for s in one.rejected_spans] == ["No\n"]
    assert pairs[2].chosen == pairs[2].rejected == ""


def test_quality_measures_and_ablations(documents, texts, empty):
    ledger = quality.quality_ledger(documents)
    rows = ledger.select("doc_id", "measures", "failures").collect()
    for row in rows:
        text, words = texts[row.doc_id], WORD.findall(texts[row.doc_id])
        windows = Counter(zip(words, words[1:], words[2:], strict=False))
        covered = {i + k for i in range(len(words) - 2) if windows[tuple(words[i : i + 3])] > 1 for k in range(3)}
        lines = [line for line in text.split("\n") if WORD.search(line)]
        m = row.measures
        assert (m.n_words, m.word_chars, m.n_repeat_words) == (len(words), sum(map(len, words)), len(covered))
        assert (m.n_symbols, m.n_dup_lines) == (len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)))
    masks = [row.failures & quality.BASE.mask for row in rows]
    effects = {row.rule: row for row in quality.ablations(ledger, quality.BASE).collect()}
    assert effects["few_words"].rejected == sum(mask & 1 for mask in masks)
    assert effects["few_words"].rejected_alone == masks.count(1)
    assert quality.quality_ledger(empty).count() == 0


@pytest.mark.parametrize("width", [2, 5])
def test_near_duplicate_groups_equal_all_pairs(spark, width, empty):
    rng = random.Random(width)
    words = [f"w{i}" for i in range(3000)]
    base = rng.choices(words, k=120)
    texts = {i: " ".join(rng.choices(words, k=rng.randint(1, 200))) for i in range(40)}
    for i in range(40, 200):
        copy = list(base)
        for _ in range(rng.randint(0, 16)):
            copy[rng.randrange(120)] = rng.choice(words)
        texts[i] = " ".join(copy)
    texts |= {300: None, 301: " ", 302: "Ab", 303: "aB\n", 304: texts[50]}
    table = spark.createDataFrame(list(texts.items()), "doc_id long, text string")

    def shingles(text):
        own = WORD.findall((text or "").lower())
        return {tuple(own[i : i + width]) for i in range(max(len(own) - width + 1, min(len(own), 1)))}

    sets = {i: shingles(text) for i, text in texts.items()}
    group = {i: i for i in texts}
    for a in texts:
        for b in texts:
            both = len(sets[a] & sets[b])
            if a < b and both and 100 * both >= 80 * len(sets[a] | sets[b]) and group[a] != group[b]:
                low, high = sorted((group[a], group[b]))
                group = {i: low if g == high else g for i, g in group.items()}
    rows = near_duplicates.near_duplicate_groups(table, shingle_words=width).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in rows} == {i: (len(sets[i]), group[i]) for i in texts}
    assert near_duplicates.near_duplicate_groups(empty).count() == 0


def test_chains_of_links_are_followed_across_tasks(spark):
    rng = random.Random(6)
    ids = rng.sample(range(1_000_000), 6_000)
    groups = [ids[i : i + 60] for i in range(0, 6_000, 60)]
    falling = [sorted(group) for group in groups[:50]]
    links = [pair for group in falling + groups[50:] for pair in zip(group, group[1:], strict=False)]
    rng.shuffle(links)
    coalesce = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(coalesce)
    spark.conf.set(coalesce, "false")
    try:
        result = near_duplicates.connected(spark.createDataFrame(links, "a long, b long").repartition(16))
        rows = [(r.a, r.b) for r in result.collect()]
        sizes = [r["count"] for r in result.groupBy(F.input_file_name()).count().collect()]
    finally:
        spark.conf.set(coalesce, before)
    assert sorted(rows) == sorted((i, min(group)) for group in groups for i in group if i != min(group))
    # No task had all links.
    assert max(sizes) < len(rows) / 2


def test_one_row_of_each_group_is_kept_whatever_its_id(spark):
    one, other, third = (" ".join(f"{name}{i}" for i in range(60)) for name in "abc")
    rows = [(5, one), (5, one), (3, one + " more"), (None, one), (None, other), (None, other), (7, third), (None, None), (8, " ")]
    table = spark.createDataFrame(rows, "doc_id long, text string").repartition(4)
    kept = corpus_pipeline.near_duplicate_documents(spark, table, "").collect()
    assert Counter(map(tuple, kept)) == Counter([(3, one + " more"), (None, other), (7, third), (None, None), (8, " ")])


def test_warc_round_trip_and_reruns(spark):
    long = "<p>" + "x" * 200
    pages = [(i, f"http://a.example/{i}", f"<p>{i}" * 40) for i in range(30)] + [(50, "u", long), (40, "u", long), (60, None, None), (61, "u", "é"), (62, "u", "é")]
    table = spark.createDataFrame(pages, "page_id long, url string, html string")
    folders = [new_run_folder(spark, "warc-test") for _ in range(2)]
    manifests = [warc.write_warc(table.repartition(n), folder, ids_per_shard=20, file_bytes=900) for n, folder in enumerate(folders, 2)]
    files = [{(r.name, r.sha256) for r in manifest.collect()} for manifest in manifests]
    assert files[0] == files[1] and len(files[0]) > 4
    rows = {r.page_id: r for r in warc.read_warc(spark, folders[0]).collect()}
    assert len(rows) == len(pages)
    for page, _, html in pages:
        payload = (html or "").encode()
        assert (rows[page].payload_bytes, rows[page].payload_digest) == (len(payload), hashlib.sha256(payload).hexdigest())
    assert {i: r.refers_to for i, r in rows.items() if r.record_type == "revisit"} == {50: 40}
    assert warc.read_warc(spark, folders[0]).select(F.spark_partition_id()).distinct().count() > 1


def test_warc_of_no_pages(spark):
    folder = new_run_folder(spark, "warc-test")
    assert warc.write_warc(spark.createDataFrame([], "page_id long, url string, html string"), folder).isEmpty()
    assert warc.read_warc(spark, folder).isEmpty()


def test_mix_reaches_targets_and_is_repeatable(spark, documents, empty):
    rows = [(i, " ".join("w" * (i % 40)), f"s{i % 7 if i % 3 else 0}") for i in range(3000)]
    table = spark.createDataFrame(rows, "doc_id long, text string, source string")
    mix = mixing.mix_sources(table).collect()
    taken, target, size = Counter(), {}, {}
    for row in mix:
        assert 0 <= row.copies <= 3
        taken[row.source] += row.copies * row.size
        target[row.source], size[row.source] = row.target, row.source_size
    assert sum(target.values()) == pytest.approx(sum(size.values()))
    assert all(abs(taken[s] - target[s]) <= 120 and target[s] <= 3 * size[s] for s in target)
    again = mixing.mix_sources(table.repartition(5)).collect()
    assert {(r.doc_id, r.copies) for r in again} == {(r.doc_id, r.copies) for r in mix}
    odd = mixing.mix_sources(documents)
    assert mixing.emit_mix(documents, odd).count() == odd.agg(F.sum("copies")).first()[0]
    assert mixing.mix_sources(empty).count() == 0


def test_word_classes_are_stable():
    assert lm_scoring._class_of(b"action") == zlib.crc32(b"on") % 64
