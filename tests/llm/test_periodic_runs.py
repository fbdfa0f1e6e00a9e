"""Periodic runs against brute force, on made-up texts."""

from __future__ import annotations

import random

from tests.llm.texts import frame
from tripmart.llm.periodic_runs import periodic_runs, run_digests


def plain_runs(words: list[str], min_length: int) -> list[tuple[int, int, int]]:
    """Try every period at every place."""
    found = {}
    for period in range(1, len(words) // 2 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length = end - start + period
            if end > start and length >= max(min_length, 2 * period):
                found.setdefault((start, length), period)
            start = max(end, start + 1)
    return sorted(((s, n, p) for (s, n), p in found.items()), key=lambda r: (r[0], r[2]))


def test_runs_match_brute_force(spark):
    rng = random.Random(3)
    texts = [None, "", " \n\t", "a", "a " * 5000, "a b " * 20 + "a", "x " + "a b c " * 9 + "a b x"]
    for _ in range(400):
        words = [rng.choice("abc"[: rng.randrange(1, 4)]) for _ in range(rng.randrange(70))]
        if len(words) > 9:  # a periodic stretch amid the rest
            start, period = rng.randrange(5), rng.randrange(1, 9)
            for i in range(start + period, rng.randrange(start, len(words))):
                words[i] = words[i - period]
        texts.append(rng.choice([" ", "\n ", "\t"]).join(words))
    # the same long phrase after ever different words is no run
    texts.append(" ".join(f"one two three four five six seven w{i}" for i in range(3000)))
    for min_length in (12, 5):
        rows = periodic_runs(frame(spark, texts), min_length).collect()
        assert [r.doc_id for r in sorted(rows)] == list(range(len(texts)))
        for row in rows:
            words = (texts[row.doc_id] or "").split()
            if len(words) > 4000:
                continue
            runs = plain_runs(words, min_length)
            assert [tuple(r) for r in row.runs] == runs
            dropped = {i for s, n, p in runs for i in range(s + p, s + n)}
            assert row.n_words == len(words)
            assert row.collapsed == " ".join(w for i, w in enumerate(words) if i not in dropped)
    long = {r.doc_id: r for r in rows}
    assert [tuple(r) for r in long[4].runs] == [(0, 5000, 1)] and long[4].collapsed == "a"
    assert long[len(texts) - 1].runs == []


def test_digests_name_the_longest_run(spark):
    docs = frame(spark, ["q " + "a b " * 6 + "x " + "c " * 12 + "y " + "d " * 11, "no run here", None])
    rows = {r.doc_id: tuple(r)[1:6] for r in run_digests(periodic_runs(docs)).collect()}
    assert rows == {0: (2, 1, 12, 2, 6000), 1: (0, None, None, None, None), 2: (0, None, None, None, None)}


def test_repeated_rows_and_empty_tables(spark):
    docs = frame(spark, ["a " * 12])
    assert [r.n_runs for r in run_digests(periodic_runs(docs.union(docs))).collect()] == [1, 1]
    assert periodic_runs(docs.limit(0)).collect() == []
