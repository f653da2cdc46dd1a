"""License spans against a search word by word, and notices with edits."""

import random
import re
from collections import Counter

import pytest

from sitepulse.llm.license_scan import NOTICES, PHRASES, Template, find_licenses


def words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def spans(spark, documents, templates):
    rows = find_licenses(spark.createDataFrame(documents, "doc_id bigint, text string"), templates).collect()
    return [(r["doc_id"], r["label"], r["first_word"], r["last_word"], r["covered"]) for r in rows]


def test_phrases_equal_brute_force(spark):
    rng = random.Random(1)
    letters = ["mit", "MIT", "license", "License", "apache", "general", "public", "é", "License-mit"]
    documents = [(i, rng.choice([" ", ", ", "\n"]).join(rng.choices(letters, k=rng.randrange(0, 80)))) for i in range(200)]
    want = Counter()
    for doc, text in documents:
        found = words(text)
        for label, phrase in PHRASES:
            parts = phrase.split()
            for at in range(len(found)):
                if found[at : at + len(parts)] == parts:
                    want[doc, label, at, at + len(parts) - 1, 1.0] += 1
    assert len(want) > 500
    assert Counter(spans(spark, documents, PHRASES)) == want


def test_notices_survive_edits(spark):
    # Made-up documents around real notices.
    notice = words(next(t.text for t in NOTICES if t.label == "mit" and len(t.text) > 100))
    changed = notice[:10] + ["really", "truly"] + notice[10:25] + notice[28:]
    before = ["w%d" % i for i in range(50)]
    documents = [(1, " ".join(before + notice + before)), (2, " ".join(before + changed)), (3, " ".join(notice[:12])), (4, " ".join(before))]
    documents.append((5, " ".join(changed + before + notice)))
    found = sorted(s for s in spans(spark, documents, NOTICES))
    assert found[0] == (1, "mit", 50, 50 + len(notice) - 1, 1.0)
    assert [s[:3] for s in found] == [(1, "mit", 50), (2, "mit", 50), (5, "mit", 0), (5, "mit", len(changed) + 50)]
    assert found[1][3] == 50 + len(changed) - 1
    assert 0.8 < found[1][4] < 1


def test_odd_rows(spark):
    documents = [(1, None), (2, ""), (None, "MIT License"), (3, "mit license"), (3, "mit license"), (3, "the mit license"), (4, "mit")]
    found = Counter(s[:4] for s in spans(spark, documents, PHRASES))
    assert found == {(None, "mit", 0, 1): 1, (3, "mit", 0, 1): 1, (3, "mit", 1, 2): 1}
    assert spans(spark, [], PHRASES) == []
    with pytest.raises(ValueError):
        spans(spark, documents, [Template("x", "one")])


def test_very_long_text(spark):
    text = "a b c d e f " * 200_000 + "apache license"
    assert spans(spark, [(1, text)], PHRASES) == [(1, "apache", 1_200_000, 1_200_001, 1.0)]
