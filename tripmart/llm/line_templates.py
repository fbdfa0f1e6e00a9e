"""Line deduplication: templates of recurring lines from a tree of fixed depth."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmart.llm.expressions import WHITE_SPACE, bind, checkpointed, words

VARIABLE = "<*>"
_TEXTS_AT_ONCE = 1000
_ODD = np.uint64(0x9E3779B97F4A7C15)


def _hashed(token: Column) -> Column:
    """The hash of a token; NULL, for a variable field, if it holds a digit."""
    return F.when(~token.rlike("[0-9]"), F.xxhash64(token))


def _leaves(lines: pa.Array, depth: int) -> np.ndarray:
    """The leaf of the tree that each line, trimmed and with a word, belongs to.

    The first level of the tree is the number of tokens, the next ones are the leading tokens.
    """
    tokens = pc.ascii_split_whitespace(lines)
    offsets = tokens.offsets.to_numpy() - tokens.offsets[0].as_py()
    sizes, values = np.diff(offsets), tokens.flatten()
    leaf = sizes.astype(np.uint64)
    for level in range(depth):
        token = values.take(pa.array(offsets[:-1] + np.minimum(level, sizes - 1)))
        masked = pc.if_else(pc.match_substring_regex(token, "[0-9]"), VARIABLE, token)
        hashed = pd.util.hash_array(masked.to_numpy(zero_copy_only=False), categorize=False)
        leaf = (leaf ^ np.where(level < sizes, hashed, np.uint64(0))) * _ODD
        leaf ^= leaf >> np.uint64(31)
    return leaf.view(np.int64)


def _lines(docs: DataFrame, depth: int) -> DataFrame:
    """Every line with a word: row, number of the line, its leaf in the tree and its text."""

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, _TEXTS_AT_ONCE):
                rows = batch.slice(at, _TEXTS_AT_ONCE)
                split = pc.split_pattern(pc.fill_null(rows["text"], ""), "\n")
                offsets = split.offsets.to_numpy() - split.offsets[0].as_py()
                counts = np.diff(offsets)
                owner = np.repeat(np.arange(len(counts)), counts)
                line_no = np.arange(len(owner)) - np.repeat(offsets[:-1], counts)
                lines = pc.ascii_trim_whitespace(split.flatten())
                has_word = pc.not_equal(lines, "")
                lines, kept = lines.filter(has_word), has_word.to_numpy(zero_copy_only=False)
                yield pa.RecordBatch.from_arrays(
                    [
                        rows["row"].take(pa.array(owner[kept])),
                        pa.array(line_no[kept], pa.int32()),
                        pa.array(_leaves(lines, depth)),
                        lines,
                    ],
                    ["row", "line_no", "leaf", "line"],
                )

    return docs.select("row", "text").mapInArrow(
        parse, "row struct<doc_id: long, text_hash: long>, line_no int, leaf long, line string"
    )


def _broadcast_if_few(df: DataFrame, most_rows: int) -> DataFrame:
    """``df`` stored, and marked for broadcast if it has at most so many rows."""
    stored = checkpointed(df)
    return F.broadcast(stored) if stored.count() <= most_rows else stored


def recurring_lines(
    docs: DataFrame,
    min_docs: int = 5,
    depth: int = 3,
    min_constant: float = 0.7,
    max_broadcast_rows: int = 1_000_000,
) -> DataFrame:
    """The lines of ``docs`` (``row``, ``text``) that follow a template of many documents.

    A tree of fixed depth sorts lines by their number of tokens and their ``depth`` leading ones.
    Within a leaf a token is constant if it stands at its place in the lines of at least
    ``min_docs`` documents; all others, and those with digits, are variable fields. Lines of
    which at least ``min_constant`` is constant have a template. Returns ``row``, ``line_no`` and
    ``template`` where at least ``min_docs`` documents share it.

    The leaves that several documents share, their constant tokens and the recurring templates are
    broadcast after counting them, so that the lines of a very common template stay where they
    are; above ``max_broadcast_rows`` these joins shuffle.
    """
    lines = _lines(docs, depth)
    busy = _broadcast_if_few(
        lines.select("row", "leaf")
        .distinct()
        .groupBy("leaf")
        .agg(F.count("*").alias("n_docs"))
        .where(F.col("n_docs") >= min_docs)
        .select("leaf"),
        max_broadcast_rows,
    )
    shared = checkpointed(
        lines.join(busy, "leaf").distinct().withColumn("line_id", F.monotonically_increasing_id())
    )
    # most rows are handled here, so lines and tokens go by number and hash
    tokens = shared.select(
        "line_id",
        "leaf",
        F.xxhash64("row").alias("doc"),
        F.posexplode(F.transform(words(F.col("line")), _hashed)).alias("place", "token"),
    )
    constants = _broadcast_if_few(
        tokens.where("token is not null")
        .groupBy("leaf", "place", "token")
        .agg(F.count_distinct("doc").alias("n_docs"))
        .where(F.col("n_docs") >= min_docs)
        .select("leaf", "place", "token", F.lit(True).alias("constant")),
        max_broadcast_rows,
    )
    field = F.when(F.col("constant"), F.col("token"))
    fields = (
        tokens.drop("doc")
        .join(constants, ["leaf", "place", "token"], "left")
        .groupBy("line_id")
        .agg(
            F.bit_xor(F.xxhash64("place", field)).alias("fields"),
            F.avg(F.coalesce(F.col("constant").cast("int"), F.lit(0))).alias("share"),
        )
        .where(F.col("share") >= min_constant)
    )
    templates = (
        shared.select("line_id", "row", "line_no", "leaf")
        .join(fields, "line_id")
        .select("row", "line_no", F.xxhash64("leaf", "fields").alias("template"))
    )
    templates = checkpointed(templates)
    recurring = _broadcast_if_few(
        templates.groupBy("template")
        .agg(F.count_distinct("row").alias("n_docs"), F.min("row").alias("first_row"))
        .where(F.col("n_docs") >= min_docs),
        max_broadcast_rows,
    )
    return templates.join(recurring, "template")


def repeated_long_lines(docs: DataFrame, min_words: int = 50) -> DataFrame:
    """Lines of at least ``min_words`` words that several documents hold word for word.

    So long a line is not repeated by chance, so two documents are enough. Takes and returns the
    same columns as :func:`recurring_lines`; ``template`` is the hash of the line.
    """
    line = F.btrim("line", F.lit(WHITE_SPACE))
    lines = checkpointed(
        docs.select("row", F.posexplode(F.split("text", "\n")).alias("line_no", "line"))
        .where((F.length("line") >= 2 * min_words - 1) & (F.size(words(F.col("line"))) >= min_words))
        .select("row", "line_no", F.xxhash64(line).alias("template"))
    )
    repeated = (
        lines.groupBy("template")
        .agg(F.count_distinct("row").alias("n_docs"), F.min("row").alias("first_row"))
        .where(F.col("n_docs") >= 2)
    )
    return lines.join(repeated, "template")


def drop_recurring_lines(
    docs: DataFrame,
    min_docs: int = 5,
    depth: int = 3,
    min_constant: float = 0.7,
    min_long_words: int = 50,
) -> DataFrame:
    """Texts without the lines whose template recurs across documents, and without repeated long lines.

    ``docs`` has ``doc_id`` and ``text``. Returns one row per row of it: ``doc_id``, ``text``
    without the recurring lines (see :func:`recurring_lines` and, for lines of at least
    ``min_long_words`` words, :func:`repeated_long_lines`), ``n_lines`` (with a word) and
    ``n_dropped``. The document with the lowest ``doc_id`` keeps a template's lines, so that
    nothing vanishes from the corpus altogether.

    A NULL text stays NULL, an empty one empty. Repeated rows count as one document.
    Other columns are ignored. Counts combine on each task before they are shuffled, and only
    lines in leaves that several documents share are looked at token by token.
    """
    row = F.struct("doc_id", F.xxhash64("text").alias("text_hash"))
    numbered = docs.select("doc_id", "text", row.alias("row"))
    dropped = (
        recurring_lines(numbered, min_docs, depth, min_constant)
        .unionByName(repeated_long_lines(numbered, min_long_words))
        .where(F.col("row") != F.col("first_row"))
        .groupBy("row")
        .agg(F.sort_array(F.collect_set("line_no")).alias("dropped"))
    )
    lines = F.split("text", "\n")
    none = F.array().cast("array<int>")

    def between_dropped(lines: Column) -> Column:
        """The stretches of lines before, between and after the dropped ones."""
        ends = F.concat("dropped", F.array(F.size(lines)))
        return F.flatten(
            F.transform(
                F.arrays_zip(F.concat(F.array(F.lit(-1)), "dropped").alias("last"), ends.alias("next")),
                lambda gap: F.slice(lines, gap["last"] + 2, gap["next"] - gap["last"] - 1),
            )
        )

    has_word = F.filter(lines, lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    return (
        numbered.join(dropped, "row", "left")
        .withColumn("dropped", F.coalesce("dropped", none))
        .select(
            "doc_id",
            F.when(F.size("dropped") > 0, F.array_join(bind(lines, between_dropped), "\n")).otherwise(F.col("text")).alias("text"),
            F.coalesce(F.size(has_word), F.lit(0)).alias("n_lines"),
            F.size("dropped").alias("n_dropped"),
        )
    )
