"""Ranked search against scores computed one by one, on made-up texts."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np

from tests.llm.texts import WORDS, frame, prose
from tripmart.llm import lexical_search
from tripmart.llm.lexical_search import BallTree, Queries, ranked_search

ITEMS = "item_id long, text string, rank string"


def plain_search(texts, items, k=10):
    """Every document scored for every item."""
    def counted(text):
        return Counter(w.lower() if w.isascii() else w for w in re.findall(r"[^\W_]+", text or ""))

    docs = [counted(t) for t in texts]
    lengths = [sum(d.values()) for d in docs]
    n, total = sum(x > 0 for x in lengths), sum(lengths)
    containing = Counter(term for d in docs for term in d)
    found = set()
    for item_id, text in items:
        scores = []
        for doc_id, doc in enumerate(docs):
            score = 0
            for term, repeats in counted(text).items():
                if term in doc:
                    norm = 25 + 75 * lengths[doc_id] * n // total
                    worth = 10**9 * doc[term] // (1000 * doc[term] + 8 * norm)
                    score += repeats * math.floor(1000 * math.log((2 * n + 2) / (2 * containing[term] + 1))) * worth
            if score > 0:
                scores.append((-score, doc_id))
        found |= {(item_id, rank, doc_id, -s) for rank, (s, doc_id) in enumerate(sorted(scores)[:k], 1)}
    return found


def test_search_matches_scores_of_all_documents(spark, monkeypatch):
    rng = random.Random(5)
    texts = [prose(i, rng.randrange(1, 60)) for i in range(900)]
    texts += [texts[5]] * 15 + [None, "", " .,", "été Straße 3.5", "ÉTÉ", "it's " * 3000, prose(1, 30_000)]
    items = [(i, f"{prose(i, 12)}, {rng.choice(WORDS).upper()}!") for i in range(40)]
    items += [(100, None), (101, "..."), (102, "unheard words"), (103, "été it it"), (104, texts[5])]
    asked = spark.createDataFrame([(*i, "x") for i in items], ITEMS)
    want = plain_search(texts, items)
    assert {tuple(r) for r in ranked_search(frame(spark, texts).repartition(3), asked.union(asked)).collect()} == want
    blocks = ranked_search(frame(spark, texts), asked, items_at_once=7)
    assert {tuple(r) for r in blocks.collect()} == want


def test_empty_tables(spark):
    docs, items = frame(spark, ["a b"]), spark.createDataFrame([(1, "a", "x")], ITEMS)
    for found in (
        ranked_search(docs, items.limit(0)),
        ranked_search(docs.limit(0), items),
        ranked_search(frame(spark, [None]), items),
    ):
        assert found.columns == ["item_id", "rank", "doc_id", "score"] and found.collect() == []


def test_bounds_hold_and_leave_out_most_documents(monkeypatch):
    """Documents of two kinds, alike within each: a query for one need not look at the other."""
    rng = np.random.default_rng(1)
    n, per = 4000, 8
    terms = np.arange(per) + 20 * (np.arange(n) % 2)[:, None]
    values = rng.integers(400_000, 500_000, (n, per))
    weights = np.full(40, 3000)
    queries = Queries(np.array([0]), np.arange(4), np.ones(4, dtype=np.int64))
    tree = BallTree(np.full(n, per), terms.ravel(), values.ravel(), weights, queries)
    scores = np.where(terms < 4, values * 3000, 0).sum(axis=1)
    assert all(scores[tree.rows[start:end]].max() <= bounds[0] for start, end, _, bounds in tree.balls)
    looked_at = []
    monkeypatch.setattr(lexical_search.np, "flatnonzero", lambda x, f=np.flatnonzero: looked_at.append(len(x)) or f(x))
    best: list[tuple[int, int]] = []
    tree.search(0, weights, best, np.arange(n), 10)
    assert sorted(best) == sorted(zip(scores.tolist(), (-np.arange(n)).tolist(), strict=True))[-10:]
    assert sum(looked_at) <= 0.6 * n
