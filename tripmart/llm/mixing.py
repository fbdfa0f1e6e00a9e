"""Mixing document sources to target weights by weighted fair queueing."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripmart.llm.expressions import bind, checkpointed, words

_ROWS_PER_RANGE = 50_000
_LANES = 64


def source_targets(
    sources: DataFrame, weights: tuple[float, ...] = (1.0, 2.0, 3.0), max_epochs: int = 3
) -> DataFrame:
    """How many words the mix should take from each source.

    ``sources`` has one row per source with ``source`` and ``source_size``. Sources ordered by
    code point, NULL last, get ``weights`` in turn and share the sum of all sizes in proportion.
    A target stops at ``max_epochs`` times its source's size; the excess goes to the other
    sources by weight until none is above its limit.

    Sources hit their limit in the order of ``limit / weight``. Once the first ones are held at
    their limits, the others share what is left at one common level, so the level follows from
    running sums in that order. All windows run over one row per source.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    by_limit = Window.orderBy("fill_level", F.col("source").asc_nulls_last())
    before = by_limit.rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    in_turn = F.array(*[F.lit(float(w)) for w in weights])
    ranked = (
        sources.withColumn("rank", F.row_number().over(by_name) - 1)
        .withColumn("weight", F.get(in_turn, F.col("rank") % len(weights)))
        .withColumn("limit", max_epochs * F.col("source_size").cast("double"))
        .withColumn("fill_level", F.col("limit") / F.col("weight"))
    )
    held = F.coalesce(F.sum("limit").over(before), F.lit(0.0))
    weight_left = F.sum("weight").over(everything) - F.coalesce(
        F.sum("weight").over(before), F.lit(0.0)
    )
    level = (F.sum("source_size").over(everything) - held) / weight_left
    # the level once all sources with a smaller fill level are held; it applies from the first
    # source that it does not fill, and holding that one too would only lower it
    levels = ranked.withColumn("level", level).withColumn(
        "common_level",
        F.max(F.when(F.col("level") <= F.col("fill_level"), F.col("level"))).over(everything),
    )
    target = F.when(F.col("fill_level") <= F.col("common_level"), F.col("limit")).otherwise(
        F.coalesce("common_level", "fill_level") * F.col("weight")
    )
    return levels.select("source", "source_size", target.alias("target"))


def _running_sum(
    df: DataFrame, value: str, order: list[str], split: Column, within: list[str]
) -> DataFrame:
    """Add ``running``: the sum of ``value`` up to and including each row and its ties.

    ``split`` numbers consecutive ranges of the order, so that rows are summed in parallel
    within ranges and only one row per range is summed in sequence.
    """
    ranged = df.withColumn("range", split)
    totals = ranged.groupBy(*within, "range").agg(F.sum(value).alias("range_sum"))
    earlier = (
        Window.partitionBy(*within).orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = totals.select(
        *within, "range", F.coalesce(F.sum("range_sum").over(earlier), F.lit(0)).alias("offset")
    )
    inside = Window.partitionBy(*within, "range").orderBy(*order)
    return (
        ranged.join(offsets, [*within, "range"])
        .withColumn("running", F.col("offset") + F.sum(value).over(inside))
        .drop("range", "offset")
    )


def mix_sources(
    docs: DataFrame,
    weights: tuple[float, ...] = (1.0, 2.0, 3.0),
    max_epochs: int = 3,
    seed: int = 17,
) -> DataFrame:
    """How often the mix takes each document, so that sources meet their target weights.

    ``docs`` has ``doc_id``, ``text`` and ``source``; a document's size is its number of words.
    The result has one row per row of ``docs``: ``doc_id``, ``size``, ``source_size``,
    ``target`` (see :func:`source_targets`), ``epochs`` (how often it is taken, at most
    ``max_epochs``) and ``taken`` (``epochs * size``).

    Each source is a queue of its documents in a shuffled order, repeated up to ``max_epochs``
    times. A document's virtual finish time is the number of words queued up to its end, divided
    by the source's target. The mix takes documents in order of finish time until the budget,
    the size of the whole corpus, is spent; documents with equal finish times are taken together.
    Finish times are brought forward by half the document's own size: one during which the budget
    ends is taken if at least half of it fits, so that a long one does not leave its source far
    from its target.

    The shuffle is a hash of ``doc_id`` and ``seed``, so reruns agree. NULL and empty texts have
    size 0, stay in the mix once and take nothing from the budget. A NULL source is a source of its own. Extra columns
    are ignored, and an empty table gives an empty result. Sources are cut into ranges of their
    shuffled order, so one that holds a third of all rows is spread over many tasks.
    """
    text = F.coalesce("text", F.lit(""))
    sized = checkpointed(
        docs.select(
            "doc_id",
            "source",
            bind(words(text), lambda w: F.size(w).cast("long")).alias("size"),
            F.xxhash64("doc_id", F.lit(seed)).alias("place"),
        )
    )
    sources = sized.groupBy("source").agg(
        F.sum("size").alias("source_size"), F.count("*").alias("source_docs")
    )
    queues = checkpointed(
        source_targets(sources, weights, max_epochs)
        .alias("t")
        .join(sources.alias("s"), F.col("t.source").eqNullSafe(F.col("s.source")))
        .select(
            F.xxhash64(F.col("t.source").isNull(), "t.source").alias("queue"),
            "t.source_size",
            "t.target",
            F.ceil(F.col("source_docs") / _ROWS_PER_RANGE).alias("ranges"),
        )
    )
    # the few rows of sources are sent once per lane, so that the join splits large sources too
    lane = F.explode(F.sequence(F.lit(0), F.lit(_LANES - 1)))
    queued = (
        sized.select(
            "doc_id",
            F.xxhash64(F.col("source").isNull(), "source").alias("queue"),
            "size",
            "place",
            F.pmod("place", F.lit(_LANES)).cast("int").alias("lane"),
        )
        .join(queues.withColumn("lane", lane), ["queue", "lane"])
        .drop("lane")
    )
    # the hash spreads evenly over the long range: its upper bits number the ranges in order
    share = (F.shiftright("place", 32) + 2**31) / F.lit(float(2**32))
    positions = checkpointed(
        _running_sum(
            queued, "size", ["place"], F.floor(share * F.col("ranges")), ["queue"]
        ).drop("place", "ranges")
    )

    def finish(epoch: Column) -> Column:
        """Virtual finish time of a document in an epoch, brought forward by half its own size."""
        return (F.col("running") - F.col("size") / 2 + epoch * F.col("source_size")) / F.col("target")

    turns = (
        positions.where("size > 0")
        .select("*", F.explode(F.sequence(F.lit(0), F.lit(max_epochs - 1))).alias("epoch"))
        .select("size", finish(F.col("epoch")).alias("finish"))
        .where("finish <= 2")
    )
    totals = positions.agg(F.sum("size").alias("budget"), F.count("*").alias("rows"))
    budget = totals.select("budget", F.ceil(F.col("rows") / _ROWS_PER_RANGE).alias("ranges"))
    last = (
        _running_sum(
            turns.crossJoin(F.broadcast(budget)),
            "size",
            ["finish"],
            F.floor(F.col("finish") * F.col("ranges")),
            [],
        )
        .where("running <= budget")
        .agg(F.max("finish").alias("last"))
    )
    return (
        positions.crossJoin(F.broadcast(last))
        .withColumn(
            "epochs",
            F.when(
                F.col("size") > 0,
                F.size(
                    F.filter(
                        F.sequence(F.lit(0), F.lit(max_epochs - 1)),
                        lambda epoch: finish(epoch) <= F.col("last"),
                    )
                ),
            ).otherwise(1),
        )
        .select(
            "doc_id",
            "size",
            "source_size",
            F.coalesce("target", F.lit(0.0)).alias("target"),
            F.coalesce("epochs", F.lit(0)).alias("epochs"),
            (F.coalesce("epochs", F.lit(0)) * F.col("size")).alias("taken"),
        )
    )
