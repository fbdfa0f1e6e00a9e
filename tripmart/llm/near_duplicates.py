"""Near-duplicate documents: a Jaccard join on word n-grams with Bayesian candidate pruning."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.llm.batches import by_size
from tripmart.llm.components import connected_components
from tripmart.llm.expressions import checkpointed

_BANDS, _ROWS = 32, 4  # at similarity 0.8 a pair shares no band once in 20 million times
_HASHES = _BANDS * _ROWS
_STEP = 16  # MinHash values compared between two looks at the posterior
_SIGNATURE_BLOCK = 4096  # signatures of a group that one task compares with as many others
_TEXT_BLOCK, _TEXT_BLOCK_BYTES = 1024, 8 << 20  # the same for whole texts
_BYTES_AT_ONCE = 4 << 20
_MULTIPLIERS = np.random.default_rng(5).integers(1, 2**63, _HASHES, dtype=np.uint64) | 1
_ODD = np.uint64(0x9E3779B97F4A7C15)


def shingles(texts: pa.Array, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``n`` words, text after text, and the number in each text.

    Words stand between ASCII white space. A text of fewer than ``n`` words has one shingle, all
    of it; one without words has none.
    """
    split = pc.ascii_split_whitespace(pc.ascii_trim_whitespace(texts))
    words = split.flatten().dictionary_encode()
    known = pd.util.hash_array(np.array(words.dictionary.to_pylist(), dtype=object), categorize=False)
    hashes = known[words.indices.to_numpy()] if len(words) else np.empty(0, np.uint64)
    offsets = split.offsets.to_numpy() - split.offsets[0].as_py()
    sizes = np.where(pc.equal(pc.ascii_trim_whitespace(texts), "").to_numpy(False), 0, np.diff(offsets))
    counts = np.where(sizes > 0, np.maximum(sizes - n + 1, 1), 0)
    ends = np.cumsum(counts)
    first = np.repeat(offsets[:-1] - (ends - counts), counts) + np.arange(counts.sum())
    last = np.repeat(offsets[:-1] + sizes, counts)
    result = np.zeros(len(first), dtype=np.uint64)
    for k in range(n):
        inside = first + k < last
        word = np.where(inside, hashes[np.minimum(first + k, max(len(hashes) - 1, 0))], np.uint64(k))
        result = (result ^ word) * _ODD
        result ^= result >> np.uint64(29)
    return result, counts


def _sketches(batches: Iterator[pa.RecordBatch], n: int) -> Iterator[pa.RecordBatch]:
    """MinHash signature and band keys of each text that has words."""
    for batch in batches:
        for rows in by_size(batch, "text", _BYTES_AT_ONCE):
            hashes, counts = shingles(rows["text"], n)
            has = counts > 0
            if not has.any():
                continue
            starts = (np.cumsum(counts) - counts)[has]
            minima = np.empty((len(starts), _HASHES), dtype=np.uint32)
            for k, multiplier in enumerate(_MULTIPLIERS):
                values = ((hashes * multiplier) >> np.uint64(32)).astype(np.uint32)
                minima[:, k] = np.minimum.reduceat(values, starts)
            keys = np.zeros((len(starts), _BANDS), dtype=np.uint64) + np.arange(1, _BANDS + 1, dtype=np.uint64)
            for k in range(_ROWS):
                keys = (keys ^ minima[:, k::_ROWS]) * _ODD
                keys ^= keys >> np.uint64(31)
            signatures = minima.astype(np.uint16)
            yield pa.RecordBatch.from_arrays(
                [
                    rows["doc_id"].filter(pa.array(has)),
                    pa.array([s.tobytes() for s in signatures], pa.binary()),
                    pa.ListArray.from_arrays(
                        np.arange(0, keys.size + 1, _BANDS, dtype=np.int32),
                        pa.array(keys.view(np.int64).ravel()),
                    ),
                    pc.cast(pc.binary_length(rows["text"]), pa.int64()).filter(pa.array(has)),
                ],
                ["doc_id", "signature", "bands", "n_bytes"],
            )


def fewest_matches(threshold: float, tolerance: float) -> list[int]:
    """For each look, the fewest equal MinHash values with which a pair stays a candidate.

    With a uniform prior the similarity after ``m`` matches in ``h`` values follows a
    Beta(m + 1, h - m + 1) law. It reaches ``threshold`` with the probability that a binomial
    variable of ``h + 1`` trials with that rate is at most ``m``.
    """
    fewest = []
    for h in range(_STEP, _HASHES + 1, _STEP):
        posterior = 0.0
        for m in range(h + 1):
            posterior += math.comb(h + 1, m) * threshold**m * (1 - threshold) ** (h + 1 - m)
            if posterior >= tolerance:
                break
        fewest.append(m)
    return fewest


def _components(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The lowest member connected to each of ``n`` members by the pairs ``a``, ``b``."""
    label = np.arange(n)
    while True:
        before = label.copy()
        lowest = np.minimum(label[a], label[b])
        np.minimum.at(label, a, lowest)
        np.minimum.at(label, b, lowest)
        label = label[label]
        if (label == before).all():
            return label


def _documents_once(table: pa.Table) -> pa.Table:
    """Without the further rows of documents that the input repeats."""
    return table.take(np.unique(table["doc_id"].to_numpy(), return_index=True)[1])


def _across(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Members of the two blocks that a task compares; the same ones twice within a block."""
    block, low, high = (table[c].to_numpy() for c in ("block", "low", "high"))
    return np.flatnonzero(block == low), np.flatnonzero(block == high)


def _survivors(table: pa.Table, fewest: list[int]) -> pa.Table:
    """Compare MinHash values step by step, dropping pairs whose posterior gets too low.

    Returns a star of edges for each set of members that surviving pairs connect.
    """
    table = _documents_once(table)
    signatures = np.frombuffer(
        b"".join(table["signature"].to_pylist()), dtype=np.uint16
    ).reshape(-1, _HASHES)
    left, right = _across(table)
    equal = np.zeros((len(left), len(right)), dtype=np.int16)
    for k in range(_STEP):
        equal += signatures[left, k][:, None] == signatures[right, k][None, :]
    i, j = np.nonzero(equal >= fewest[0])
    matches, a, b = equal[i, j], left[i], right[j]
    for look in range(1, len(fewest)):
        values = slice(look * _STEP, (look + 1) * _STEP)
        matches = matches + (signatures[a, values] == signatures[b, values]).sum(axis=1)
        stay = matches >= fewest[look]
        matches, a, b = matches[stay], a[stay], b[stay]
    label = _components(table.num_rows, a, b)
    ids = table["doc_id"].to_numpy()
    return pa.table({"a": ids, "b": ids[label]}).filter(pa.array(label != np.arange(len(label))))


def _verified(table: pa.Table, n: int, threshold: float) -> pa.Table:
    """Exact similarity between the members of two blocks of a candidate group.

    Returns for each member the number of links found and one linked member or itself.
    """
    table = _documents_once(table)
    hashes, counts = shingles(table["text"].combine_chunks(), n)
    owner = np.repeat(np.arange(table.num_rows), counts)
    order = np.lexsort((owner, hashes))
    hashes, owner = hashes[order], owner[order]
    new = np.ones(len(hashes), dtype=bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (owner[1:] != owner[:-1])
    hashes, owner = hashes[new], owner[new]
    sizes = np.bincount(owner, minlength=table.num_rows)
    first = np.ones(len(hashes), dtype=bool)
    first[1:] = hashes[1:] != hashes[:-1]
    column = np.cumsum(first) - 1
    shared = np.bincount(column)[column] > 1
    owner, column = owner[shared], column[shared]
    column = np.unique(column, return_inverse=True)[1]
    left, right = _across(table)
    common = np.zeros((len(left), len(right)), dtype=np.float32)
    for at in range(0, int(column.max(initial=-1)) + 1, 4096):
        part = slice(*np.searchsorted(column, (at, at + 4096)))
        present = np.zeros((table.num_rows, 4096), dtype=np.float32)
        present[owner[part], column[part] - at] = 1
        common += present[left] @ present[right].T
    total = sizes[left][:, None] + sizes[right][None, :] - common
    linked = (common >= threshold * total - 1e-6) & (left[:, None] != right[None, :])
    i, j = np.nonzero(linked)
    links = np.bincount(left[i], minlength=table.num_rows)
    if table["low"][0].as_py() != table["high"][0].as_py():
        links += np.bincount(right[j], minlength=table.num_rows)
    label = _components(table.num_rows, left[i], right[j])
    ids = table["doc_id"].to_numpy()
    return pa.table({"doc_id": ids, "links": links.astype(np.int64), "to": ids[label]})


def _in_blocks(members: DataFrame) -> DataFrame:
    """Deal the members of each group to pairs of blocks, so that any two meet exactly once.

    ``members`` has ``group``, ``blocks`` (into how many the group is cut) and ``doc_id``. Groups
    of one block stay whole; in larger ones a member is sent once for each block.
    """
    return (
        members.withColumn("block", F.pmod(F.xxhash64("doc_id"), F.col("blocks")))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .withColumn("low", F.least("block", "other"))
        .withColumn("high", F.greatest("block", "other"))
        .drop("blocks", "other")
    )


def near_duplicates(
    docs: DataFrame, n: int = 5, threshold: float = 0.8, tolerance: float = 1e-6
) -> DataFrame:
    """The class of near duplicates that each document belongs to.

    Two texts are linked if the Jaccard similarity of their sets of ``n``-word shingles is at
    least ``threshold``; classes are the connected components. The result has one row per row of
    ``docs`` (``doc_id`` and ``text``): ``doc_id``, ``class_id`` (the lowest ``doc_id`` of the
    class) and ``n_links`` (how many other, different texts are linked to the document's text).

    Equal texts are joined as one. Texts that share a band of MinHash values are candidates.
    Their values are compared in steps, and a pair is dropped once the posterior probability of
    reaching ``threshold`` is below ``tolerance``. What is left forms candidate groups, within
    which similarities are exact. Large groups are compared block by block: no task holds a
    whole group and no table of all its pairs is made.

    Repeated rows of a document get the same result and are no links of one another.
    NULL texts and texts without words are like no other and form classes of their own. Other
    columns are ignored; an empty table gives an empty result.
    """
    key = F.when(F.length(F.btrim("text", F.lit(" \t\n\x0b\f\r"))) > 0, F.md5("text"))
    keyed = docs.select("doc_id", F.coalesce(key, F.col("doc_id").cast("string")).alias("key"))
    texts = checkpointed(keyed.groupBy("key").agg(F.min("doc_id").alias("text_id")))
    distinct = docs.select(F.col("doc_id").alias("text_id"), "text", key.alias("key")).join(
        texts, ["key", "text_id"]
    )
    sketches = checkpointed(
        distinct.select(F.col("text_id").alias("doc_id"), "text").mapInArrow(
            lambda batches: _sketches(batches, n),
            "doc_id long, signature binary, bands array<long>, n_bytes long",
        )
    )
    bands = sketches.select("doc_id", F.explode("bands").alias("group"))
    # near duplicates meet in many bands: one of those with the same members is enough
    groups = (
        bands.groupBy("group")
        .agg(
            F.count("*").alias("size"),
            F.min("doc_id").alias("lowest"),
            F.bit_xor(F.xxhash64("doc_id")).alias("members"),
        )
        .where("size > 1")
        .groupBy("size", "lowest", "members")
        .agg(F.min("group").alias("group"))
        .select("group", F.ceil(F.col("size") / _SIGNATURE_BLOCK).alias("blocks"))
    )
    fewest = fewest_matches(threshold, tolerance)
    candidates = (
        _in_blocks(bands.join(groups, "group"))
        .join(sketches.select("doc_id", "signature"), "doc_id")
        .groupBy("group", "low", "high")
        .applyInArrow(lambda table: _survivors(table, fewest), "a long, b long")
    )
    grouped = connected_components(candidates).select(
        F.col("node").alias("doc_id"), F.col("component").alias("group")
    )
    blocks = F.greatest(F.count("*") / _TEXT_BLOCK, F.sum("n_bytes") / _TEXT_BLOCK_BYTES)
    sizes = (
        grouped.join(sketches.select("doc_id", "n_bytes"), "doc_id")
        .groupBy("group")
        .agg(F.ceil(blocks).alias("blocks"))
    )
    verified = checkpointed(
        _in_blocks(grouped.join(sizes, "group"))
        .join(docs.select("doc_id", "text"), "doc_id")
        .groupBy("group", "low", "high")
        .applyInArrow(
            lambda table: _verified(table, n, threshold), "doc_id long, links long, to long"
        )
    )
    classes = connected_components(verified.select(F.col("doc_id").alias("a"), F.col("to").alias("b")))
    links = verified.groupBy("doc_id").agg(F.sum("links").alias("n_links"))
    of_text = (
        texts.join(links.withColumnRenamed("doc_id", "text_id"), "text_id", "left")
        .join(classes.withColumnRenamed("node", "text_id"), "text_id", "left")
        .select(
            "key",
            F.coalesce("component", "text_id").alias("class_id"),
            F.coalesce("n_links", F.lit(0)).alias("n_links"),
        )
    )
    return keyed.join(of_text, "key").select("doc_id", "class_id", "n_links")
