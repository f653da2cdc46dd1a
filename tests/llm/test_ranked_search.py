"""Ranked search against a plain scoring of every document for every query."""

import math
import random
import re
from collections import Counter

import numpy as np

from sitepulse.llm import ranked_search
from sitepulse.llm.ranked_search import rank_documents, share_terms

TERM = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def terms(text):
    return re.findall(TERM, re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def brute_force(documents, queries, k):
    counted = [(doc, Counter(terms(text))) for doc, text in documents]
    lengths = [sum(c.values()) for _, c in counted]
    n_docs, n_terms = sum(n > 0 for n in lengths), sum(lengths)
    held = Counter(t for _, c in counted for t in c)
    joined = {}
    for item, text in queries:
        joined.setdefault(item, set()).update(terms(text))
    rows = []
    for item, wanted in joined.items():
        scores = []
        for (doc, counts), n in zip(counted, lengths):
            m = 50 + 50 * n * n_docs // max(n_terms, 1)
            score = sum(
                math.floor(1000 * math.log((2 * n_docs + 2) / (2 * held[t] + 1))) * (10**9 * counts[t] // (1000 * counts[t] + 20 * m))
                for t in wanted
                if counts[t]
            )
            if score > 0:
                scores.append((-score, doc is not None, doc or 0, doc))
        rows += [(item, rank, row[3], -row[0]) for rank, row in enumerate(sorted(scores)[:k], 1)]
    return sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1]))


def ranked(spark, documents, queries, k):
    found = rank_documents(
        spark.createDataFrame(documents, "doc_id bigint, text string"), spark.createDataFrame(queries, "item_id bigint, text string"), k
    )
    return sorted(map(tuple, found.collect()), key=lambda r: (r[0] is not None, r[0] or 0, r[1]))


def test_equals_brute_force(spark, monkeypatch):
    monkeypatch.setattr(ranked_search, "BLOCK_TERMS", 60)  # several blocks of queries
    rng = random.Random(3)
    words = [rng.choice("aBcDéß漢7") * rng.randrange(1, 4) for _ in range(40)]
    documents = [(i, rng.choice([" ", ", ", "\n"]).join(rng.choices(words, k=rng.randrange(0, 60)))) for i in range(700)]
    documents += [(i, documents[5][1]) for i in range(900, 960)]  # more equal scores than places
    queries = [(i, " ".join(rng.choices(words, k=rng.randrange(1, 15)))) for i in range(20)]
    assert ranked(spark, documents, queries, 50) == brute_force(documents, queries, 50)


def test_odd_rows(spark):
    documents = [(1, None), (2, ""), (3, "?!"), (None, "Tea time"), (4, "tea"), (4, "tea"), (5, "no"), (6, "no no"), (7, "some of all")]
    queries = [(1, "TEA"), (1, "tea of time"), (2, None), (3, "..."), (None, "no"), (4, "unseen")]
    assert ranked(spark, documents, queries, 3) == brute_force(documents, queries, 3)
    assert ranked(spark, [], queries, 3) == []
    assert ranked(spark, documents, [], 3) == []


def test_very_long_text(spark):
    documents = [(1, "alpha beta " * 300_000), (2, "beta gamma"), (3, "delta")]
    assert ranked(spark, documents, [(1, "alpha"), (2, "gamma beta")], 5) == brute_force(documents, [(1, "alpha"), (2, "gamma beta")], 5)


def test_shared_sets_are_added_once():
    queries = [[0, 1, 2, 3], [0, 1, 2, 4], [0, 1, 5], [6]]
    sharing = share_terms(queries, 7)
    scores = [1 << term for term in range(7)]
    for pairs in sharing.steps:
        scores += [scores[a] + scores[b] for a, b in pairs]
    sums = np.add.reduceat(np.array(scores)[sharing.entries], sharing.starts)
    assert sums.tolist() == [sum(1 << term for term in query) for query in queries]
    assert len(sharing.entries) < sum(map(len, queries))
    assert len(scores) == len(set(scores))  # no set is built twice
