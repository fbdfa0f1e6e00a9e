"""Benchmark decontamination: documents that contain passages of evaluation items."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmart.llm.expressions import bind, checkpointed

#: Token positions that each seed compares; the tokens between them may differ. Wherever three of
#: 15 tokens are replaced, at least one of these seeds lies intact somewhere between the others.
MASKS = ((0, 1, 2, 3, 5, 6), (0, 1, 3, 5, 6, 10), (0, 1, 4, 8, 9, 10))


def _tokens(text: Column) -> Column:
    """Runs of letters and digits in lower case, so that case and punctuation do not matter."""
    return F.regexp_extract_all(F.lower(F.coalesce(text, F.lit(""))), F.lit(r"[\p{L}\p{N}]+"), F.lit(0))


def _seeds(texts: DataFrame, key: str, masks: list[tuple[int, ...]]) -> DataFrame:
    """The hash of the tokens under each mask at every position: ``key``, ``place`` and ``seed``."""

    def hashed(hashes: Column) -> Column:
        def at_every_place(mask: tuple[int, ...]) -> Column:
            room = F.greatest(F.size(hashes) - mask[-1], F.lit(0))
            name = F.lit(" ".join(map(str, mask)))
            return F.transform(
                F.slice(hashes, F.lit(1), room),
                lambda _, i: F.struct(
                    i.alias("place"), F.xxhash64(name, *[F.get(hashes, i + gap) for gap in mask]).alias("seed")
                ),
            )

        return F.concat(*map(at_every_place, masks))

    hashes = F.transform(_tokens(F.col("text")), lambda token: F.xxhash64(token))
    return texts.select(key, F.explode(bind(hashes, hashed)).alias("s")).select(key, "s.place", "s.seed")


def _run_for(size: int, min_match: float) -> tuple[int, ...]:
    """A mask for items of ``size`` tokens, too short for the others: a run of equal tokens.

    Cut into one part more than tokens may differ, such an item has a part without differences.
    """
    replaced = size - math.ceil(min_match * size)
    return tuple(range(size // (replaced + 1)))


def contaminated_passages(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 15,
    min_match: float = 0.8,
    min_tokens: int = 5,
    max_broadcast_seeds: int = 1_000_000,
) -> DataFrame:
    """Documents that share a passage with a benchmark item, allowing for replaced tokens.

    ``docs`` has ``doc_id`` and ``text``, ``benchmark`` has ``item_id`` and ``text``. Hashes of the
    tokens under fixed masks (see ``MASKS``) find places where both may agree. There both texts are
    laid side by side: the passage counts if in some run of ``window`` tokens at least the share
    ``min_match`` is equal, position by position. Returns ``doc_id``, ``item_id``, ``token`` (where
    in the document the item's first token lies or would lie) and ``matched`` (equal tokens in the
    best window), one row for the best alignment of each pair.

    Clean documents have no row. NULL and empty texts, and items of fewer than ``min_tokens``
    tokens, match nothing; items shorter than ``window`` are compared whole. Repeated rows give
    one result. Other columns are ignored.

    The seeds of the benchmark are broadcast only after counting them; above
    ``max_broadcast_seeds`` the join shuffles both sides instead. Only documents with a hit are
    read again for the comparison.
    """
    items = benchmark.select("item_id", "text")
    size = F.size(_tokens(F.col("text")))
    short = items.where(size.between(min_tokens, window - 1))
    # at most one row for each length below the window
    sizes = [r.size for r in short.select(size.alias("size")).distinct().collect()]
    runs = sorted({_run_for(n, min_match) for n in sizes})
    seeds = _seeds(items.where(size >= window), "item_id", list(MASKS))
    for n in sizes:
        seeds = seeds.unionByName(_seeds(short.where(size == n), "item_id", [_run_for(n, min_match)]))
    known = checkpointed(seeds.toDF("item_id", "item_place", "seed").distinct())
    if known.count() <= max_broadcast_seeds:
        known = F.broadcast(known)
    alignments = checkpointed(
        _seeds(docs, "doc_id", [*MASKS, *runs])
        .join(known, "seed")
        .select("doc_id", "item_id", (F.col("place") - F.col("item_place")).alias("shift"))
        .distinct()
    )
    item_tokens = items.select("item_id", _tokens(F.col("text")).alias("item")).distinct()
    doc_tokens = docs.join(alignments.select("doc_id").distinct(), "doc_id", "left_semi").select(
        "doc_id", _tokens(F.col("text")).alias("doc")
    )

    def equal(item: Column, doc: Column, shift: Column) -> Column:
        return F.transform(
            item,
            lambda token, i: F.when(
                (i + shift >= 0) & (F.get(doc, i + shift) == token), F.lit(1)
            ).otherwise(F.lit(0)),
        )

    def best(matches: Column) -> Column:
        size = F.least(F.size(matches), F.lit(window))
        starts = F.sequence(F.lit(1), F.size(matches) - size + 1)
        return F.array_max(
            F.transform(
                starts,
                lambda start: F.aggregate(F.slice(matches, start, size), F.lit(0), lambda a, b: a + b),
            )
        )

    compared = (
        alignments.join(item_tokens, "item_id")
        .join(doc_tokens, "doc_id")
        .select(
            "doc_id",
            "item_id",
            "shift",
            bind(equal(F.col("item"), F.col("doc"), F.col("shift")), best).alias("matched"),
            F.least(F.size("item"), F.lit(window)).alias("compared"),
        )
        .where(F.col("matched") >= min_match * F.col("compared"))
    )
    return (
        compared.groupBy("doc_id", "item_id")
        .agg(F.max(F.struct("matched", "shift")).alias("best"))
        .select("doc_id", "item_id", F.col("best.shift").alias("token"), "best.matched")
    )
