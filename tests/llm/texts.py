"""Made-up texts for the tests."""

from __future__ import annotations

import random

SCHEMA = "doc_id long, text string, source string, score double, size string"
WORDS = [a + b for a in "ba ke li mo nu pra ste tho".split() for b in "dan fer gil hos jat".split()]


def prose(seed: int, n: int) -> str:
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS) + rng.choice(WORDS) for _ in range(n))


def frame(spark, texts, source="web"):
    """Documents with two further columns, named like columns that operators add."""
    return spark.createDataFrame([(i, t, source, 0.5, "x") for i, t in enumerate(texts)], SCHEMA)
