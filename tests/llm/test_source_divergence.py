"""The source audit against a plain-Python version with exact fractions, on small made-up texts."""

import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from sensorhouse.llm.source_divergence import audit_sources

TERM = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")
SCHEMA = "lang string, source string, text string, value string, digest long"


def _rows():
    rng = random.Random(7)
    words = ["The", "the", "of", "Élan", "élan", "naïve", "STRASSE", "straße", "x", "日本", "it's", "3d", "end."] + [f"term{chr(97 + i)}{chr(97 + i // 5)}" for i in range(60)]
    rows = []
    for i in range(400):
        lang = rng.choice(["en", "en", "de", None])
        source = rng.choice(["a", "a", "b", "c", "", None, "é"])
        preferred = words[(len(source or "") * 7) % 40 :]
        rows.append((lang, source, " ".join(rng.choices(preferred, k=rng.randint(0, 30)))))
    rows += [("en", "silent", None), ("en", "silent", "1 2 3"), ("fr", "alone", "rare terms"), ("it", "p", None), ("it", "q", "uno"), *rows[:20]]
    rows.append(("en", "a", "endless" * 3_000 + " the of" * 4_000))
    return rows


def _expected(rows, least_documents, top_terms):
    uses, total, documents, groups = defaultdict(Counter), defaultdict(Counter), defaultdict(Counter), defaultdict(set)
    for lang, source, text in rows:
        lang, source = lang or "", source or ""
        terms = [re.sub("[A-Z]", lambda found: found[0].lower(), term) for term in TERM.findall(text or "")]
        groups[lang].add(source)
        uses[lang, source].update(terms)
        total[lang].update(terms)
        documents[lang].update(set(terms))
    result = []
    for lang, sources in groups.items():
        kept = [term for term, n in documents[lang].items() if n >= least_documents]

        def shares(counts):
            held = sum(counts[term] for term in kept)
            return {term: 1 + 10**9 * (counts[term] + 2) // (held + 2 * len(kept)) for term in kept}

        own = {source: shares(uses[lang, source]) for source in sources}
        base = shares(total[lang])
        for source in sources:
            p = own[source]
            pairs = [(other, sum((p[t] - own[other][t]) ** 2 // (p[t] + own[other][t]) for t in kept)) for other in sources - {source}]
            terms = [(t, (p[t] - base[t]) ** 2 // (p[t] + base[t])) for t in kept if uses[lang, source][t] and p[t] > base[t]]
            for part, values, most in (("pair", pairs, None), ("term", terms, top_terms)):
                ranked = sorted(values, key=lambda item: (-item[1], item[0].encode()))[:most]
                result += [(lang, source, part, item, value, rank) for rank, (item, value) in enumerate(ranked, 1)]
    return sorted(result)


@pytest.mark.parametrize("digest", [F.xxhash64, lambda term: F.length(term).cast("long")], ids=["wide digest", "digest shared by many terms"])
def test_audit_matches_exact_counting(spark, digest):
    rows = _rows()
    documents = spark.createDataFrame([(*row, "clash", 1) for row in rows], SCHEMA).repartition(4)
    found = audit_sources(documents, digest=digest, top_terms=4).collect()
    assert sorted(map(tuple, found)) == _expected(rows, 10, 4)


def test_columns_keep_their_names_and_an_empty_table_gives_no_rows(spark):
    audit = audit_sources(spark.createDataFrame([], "tongue string, site string, body string"), lang="tongue", source="site", text="body")
    assert audit.columns == ["tongue", "site", "part", "item", "value", "rank"]
    assert audit.count() == 0
