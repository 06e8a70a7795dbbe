"""Fill-in-the-middle samples against plain string slicing, on small made-up texts."""

import hashlib

import pytest

from sensorhouse.llm.infilling import Markers, infill_documents, restored_text

SCHEMA = "doc_id long, text string, form string, output string"
TEXTS = [
    None, "", "a", "é", "😀", "plain words only", "naïve café\nÜber straße", "日本語のテキスト", "a😀b😀c", "half <P> marked", "<S", "M> <", "x" * 70_000,
    "long 長い 😀 " * 9_000, "\x00\x7f\u0080߿ࠀ￿", "é combined",
]


def _expected(doc_id, text, seed=1, markers=("<P>", "<S>", "<M>")):
    text = text or ""
    digest = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h1, h2, h3, h4 = (int(digest[i : i + 8], 16) for i in range(0, 32, 8))
    if not text or any(marker in text for marker in markers) or h3 % 100 >= 90:
        return len(text), "plain", None, None, text
    cut, end = sorted((h1 % (len(text) + 1), h2 % (len(text) + 1)))
    prefix, middle, suffix = text[:cut], text[cut:end], text[end:]
    p, s, m = markers
    if h4 % 100 < 20:
        return len(text), "spm", cut, end - cut, s + suffix + p + prefix + m + middle
    return len(text), "psm", cut, end - cut, p + prefix + s + suffix + m + middle


@pytest.mark.parametrize("markers", [Markers(), Markers("[pre]", "[suf]", "[mid]")])
def test_samples_match_string_slicing_and_restore(spark, markers):
    rows = [(i, TEXTS[i % len(TEXTS)], "clash", "clash") for i in range(12 * len(TEXTS))] + [(None, "no id", "", ""), (5, "again", "", ""), (5, "again", "", "")]
    documents = spark.createDataFrame(rows, SCHEMA).repartition(3)
    samples = infill_documents(documents, markers=markers)
    found = samples.withColumn("restored", restored_text("output", "form", markers)).collect()
    expected = sorted(((row[0], *_expected(row[0], row[1], markers=markers)) for row in rows), key=repr)
    assert sorted((tuple(row)[:-1] for row in found), key=repr) == expected
    assert sorted(row.restored for row in found) == sorted(row[1] or "" for row in rows)
    assert {row.form for row in found} == {"plain", "psm", "spm"}


def test_empty_table_gives_no_samples(spark):
    assert infill_documents(spark.createDataFrame([], SCHEMA)).count() == 0


@pytest.mark.parametrize("markers", [("ab", "bc", "x"), ("", "s", "m"), ("<P>", "<P>x", "m"), ("aa", "s", "m")])
def test_markers_that_text_could_blur_are_refused(spark, markers):
    with pytest.raises(ValueError):
        infill_documents(spark.createDataFrame([], SCHEMA), markers=Markers(*markers))
