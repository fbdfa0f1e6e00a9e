"""Quality rules for documents: counts per text, and lines that many documents of a host share."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmart.llm.expressions import WHITE_SPACE, bind, checkpointed, words

_HAS_WORD = r"[^\x20\x09-\x0D]"


def _repeated_words(tokens: Column) -> Column:
    """Words that lie in a three-word window found at least twice in the text.

    Windows are compared by 64-bit hash. Most texts repeat none, which a count of the distinct
    hashes settles. In the others, sorting puts equal windows side by side, so the cost stays
    near-linear however repetitive or long the text is.
    """

    def windows(hashes: Column) -> Column:
        return F.transform(
            F.slice(hashes, F.lit(1), F.size(hashes) - 2),
            lambda h, i: F.xxhash64(h, F.get(hashes, i + 1), F.get(hashes, i + 2)),
        )

    def covered(placed: Column) -> Column:
        def shared(window: Column, i: Column) -> Column:
            before, after = F.get(placed, i - 1), F.get(placed, i + 1)
            return (before["hash"] == window["hash"]) | (after["hash"] == window["hash"])

        starts = F.sort_array(F.transform(F.filter(placed, shared), lambda w: w["start"]))
        return F.aggregate(
            starts,
            F.struct(F.lit(0).alias("count"), F.lit(0).alias("end")),
            lambda seen, start: F.struct(
                (seen["count"] + 3 - F.greatest(seen["end"] - start, F.lit(0))).alias("count"),
                (start + 3).alias("end"),
            ),
            lambda seen: seen["count"],
        )

    def count(hashes: Column) -> Column:
        placed = F.transform(hashes, lambda h, i: F.struct(h.alias("hash"), i.alias("start")))
        unique = F.size(F.array_distinct(hashes)) == F.size(hashes)
        return F.when(unique, F.lit(0)).otherwise(bind(F.sort_array(placed), covered))

    repeated = bind(
        F.transform(tokens, lambda w: F.xxhash64(w)), lambda hashes: bind(windows(hashes), count)
    )
    return F.when(F.size(tokens) >= 3, repeated).otherwise(F.lit(0))


def _lines(text: Column) -> Column:
    """The lines of a text that hold a word."""
    return F.filter(F.split(text, "\n"), lambda line: line.rlike(_HAS_WORD))


def _line_hash(line: Column) -> Column:
    """The hash of a line within its host, without regard to case and outer spaces."""
    normal = F.lower(F.btrim(line, F.lit(WHITE_SPACE)))
    return F.xxhash64(F.col("source").isNull(), "source", normal)


def _boilerplate(docs: DataFrame, min_line_docs: int, min_line_share: float) -> DataFrame:
    """The hashes (``line``) of all lines that stand in too many texts of their host."""
    lines = docs.select(
        "source",
        F.xxhash64("text").alias("text_hash"),
        F.explode(F.transform(_lines(F.col("text")), _line_hash)).alias("line"),
    )
    frequent = (
        lines.groupBy("source", "line")
        .agg(F.count_distinct("text_hash").alias("n_texts"))
        .where(F.col("n_texts") > min_line_docs)
    )
    hosts = docs.groupBy("source").agg(F.count("*").alias("host_docs"))
    return checkpointed(
        frequent.alias("f")
        .join(hosts.alias("h"), F.col("f.source").eqNullSafe(F.col("h.source")))
        .where(F.col("n_texts") > min_line_share * F.col("host_docs"))
        .select("line")
    )


def _with_own_boilerplate(docs: DataFrame, boilerplate: DataFrame) -> DataFrame:
    """``docs`` with the hashes of the boilerplate lines of each text in ``own_boilerplate``."""
    row = F.struct("doc_id", F.xxhash64(F.col("source").isNull(), "source", "text"))
    hashes = F.array_distinct(F.transform(_lines(F.col("text")), _line_hash))
    own = (
        docs.select(row.alias("row"), F.explode(hashes).alias("line"))
        .join(boilerplate, "line")
        .groupBy("row")
        .agg(F.collect_set("line").alias("own_boilerplate"))
    )
    none = F.array().cast("array<bigint>")
    return (
        docs.withColumn("row", row)
        .join(own, "row", "left")
        .withColumn("own_boilerplate", F.coalesce("own_boilerplate", none))
    )


def _verdict(
    is_boilerplate: Callable[[Column], Column],
    min_words: int,
    max_repeat_share: float,
    min_text_left: float,
) -> Column:
    """All counts of a text and what follows from them, as one struct."""
    text = F.coalesce("text", F.lit(""))
    word_counts = bind(
        words(text),
        lambda w: F.struct(
            F.size(w).cast("long").alias("n_words"),
            F.length(F.array_join(w, "")).cast("long").alias("word_chars"),
            _repeated_words(w).cast("long").alias("n_repeat_words"),
        ),
    )

    def removed(lines: Column) -> Column:
        return F.filter(lines, lambda line: is_boilerplate(_line_hash(line)))

    line_counts = bind(
        _lines(text),
        lambda x: F.struct(
            (F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
            F.length(F.array_join(x, "")).cast("long").alias("line_chars"),
            F.length(F.array_join(removed(x), "")).cast("long").alias("boilerplate_chars"),
        ),
    )

    def judged(counts: Column) -> Column:
        w, x = counts["words"], counts["lines"]
        repeats = w["n_repeat_words"] > max_repeat_share * w["n_words"]
        base_failed = (w["n_words"] < min_words) | repeats
        chars_left = x["line_chars"] - x["boilerplate_chars"]
        return F.struct(
            w["n_words"].alias("n_words"),
            w["word_chars"].alias("word_chars"),
            F.length(F.regexp_replace(text, r"[^#*$%&|<>]+", "")).cast("long").alias("n_symbols"),
            x["n_dup_lines"].alias("n_dup_lines"),
            w["n_repeat_words"].alias("n_repeat_words"),
            base_failed.alias("base_failed"),
            (~base_failed & (chars_left >= min_text_left * x["line_chars"])).alias("kept"),
            x["boilerplate_chars"].alias("boilerplate_chars"),
        )

    return bind(F.struct(word_counts.alias("words"), line_counts.alias("lines")), judged)


def cleaned_documents(
    docs: DataFrame,
    min_words: int = 50,
    max_repeat_share: float = 0.5,
    min_line_docs: int = 50,
    min_line_share: float = 0.001,
    min_text_left: float = 0.3,
    max_listed_lines: int = 10_000,
) -> DataFrame:
    """``docs`` with boilerplate lines taken out of ``text``, and a struct ``verdict``.

    See :func:`quality_verdicts` for the rules. All rows and columns of ``docs`` are returned.

    Up to ``max_listed_lines`` hashes of boilerplate lines become part of the plan, so that texts
    are cleaned where they are read; with more, each text is joined with those it holds.
    """
    boilerplate = _boilerplate(docs, min_line_docs, min_line_share)
    listed = [row["line"] for row in boilerplate.limit(max_listed_lines + 1).collect()]
    columns = docs.columns
    if len(listed) > max_listed_lines:
        docs = _with_own_boilerplate(docs, boilerplate)

    def is_boilerplate(line: Column) -> Column:
        if len(listed) > max_listed_lines:
            return F.array_contains("own_boilerplate", line)
        return line.isin(listed)

    left = F.filter(F.split("text", "\n"), lambda line: ~is_boilerplate(_line_hash(line)))
    verdict = _verdict(is_boilerplate, min_words, max_repeat_share, min_text_left)
    return docs.select(
        *[F.array_join(left, "\n").alias(c) if c == "text" else F.col(c) for c in columns],
        verdict.alias("verdict"),
    )


def quality_verdicts(docs: DataFrame, **limits: float) -> DataFrame:
    """Counts, a verdict and the cleaned text for every document.

    ``docs`` has ``doc_id``, ``text`` and ``source`` (the host). ``limits`` are those of
    :func:`cleaned_documents`. Two checks on the text alone reject it (``base_failed``): fewer than
    ``min_words`` words, or more than ``max_repeat_share`` of them in repeated three-word windows.
    Then lines, compared without regard to case and outer spaces, are counted over each host. A
    line is boilerplate if it stands in more than ``min_line_docs`` different texts of the host and
    in more than ``min_line_share`` of its documents. ``text`` is returned without these lines,
    whose length is ``boilerplate_chars``; the other counts are of the whole text. Taking
    boilerplate out must leave the share ``min_text_left`` of a document; otherwise the document is
    depleted and not ``kept``. Exact copies count as one text, so a document is not rejected for
    having been copied.

    A NULL or empty text has no words and fails; it is returned as it is. A NULL source is a host
    of its own. Repeated rows each get the same verdict. Other columns of ``docs`` are ignored. An
    empty table gives an empty result.

    Only line hashes are shuffled to count them, and the counts combine on each task first, so
    neither a host nor a line that holds a third of all rows burdens one task.
    """
    judged = cleaned_documents(docs.select("doc_id", "text", "source"), **limits)
    return judged.select("doc_id", "verdict.*", "text")
