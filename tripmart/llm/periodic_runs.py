"""Periodic runs of words in texts: stretches that repeat the same words over and over."""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.llm.batches import by_size, split_words

_BYTES_AT_ONCE = 3 << 20

@dataclass
class _Interval:
    """Suffixes with a common start: all their places, and the same by the word to their left."""

    places: list[int]
    classes: dict[int, list[int]]


def _prefix_ranks(codes: np.ndarray) -> list[np.ndarray]:
    """Ranks of all suffixes by their first 1, 2, 4, ... words, until no two are equal.

    At each level, suffixes have the same rank if and only if they begin with the same words.
    The last code must occur nowhere else.
    """
    order = np.argsort(codes, kind="stable")
    place = np.arange(len(codes), dtype=np.int32)
    new = np.ones(len(codes), dtype=bool)
    new[1:] = codes[order[1:]] != codes[order[:-1]]
    rank = np.empty(len(codes), dtype=np.int32)
    rank[order] = np.maximum.accumulate(np.where(new, place, 0))
    levels, width = [rank], 1
    tied = order[~(new & np.append(new[1:], True))]
    while len(tied):
        first, second = rank[tied], rank[tied + width]
        by = np.lexsort((second, first))
        tied, first, second = tied[by], first[by], second[by]
        place = np.arange(len(tied), dtype=np.int32)
        group = np.ones(len(tied), dtype=bool)
        group[1:] = first[1:] != first[:-1]
        new = group.copy()
        new[1:] |= second[1:] != second[:-1]
        group_start = np.maximum.accumulate(np.where(group, place, 0))
        rank = rank.copy()
        rank[tied] = first + np.maximum.accumulate(np.where(new, place, 0)) - group_start
        levels.append(rank)
        width *= 2
        tied = tied[~(new & np.append(new[1:], True))]
    return levels


def _common_words(levels: list[np.ndarray], a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """How many words the suffixes at ``a`` and ``b`` share at their start, pair by pair."""
    common = np.zeros(len(a), dtype=np.int64)
    for k in range(len(levels) - 1, -1, -1):
        common += np.where(levels[k][a + common] == levels[k][b + common], 1 << k, 0)
    return common


def _neighbours(places: list[int], i: int, common: int) -> list[int]:
    """Those next to ``i`` in an ordered list that lie at most ``common`` words apart from it."""
    at = bisect_left(places, i)
    return [j for j in places[max(at - 1, 0) : at + 1] if abs(i - j) <= common]


def _unite(a: _Interval, b: _Interval, common: int, pairs: list[tuple[int, int, int]]) -> _Interval:
    """Unite two sets of suffixes that share ``common`` words, and note pairs between them.

    The words to the left of a pair from different classes differ, and so do those after the
    common ones: the pair is maximal. If it lies at most ``common`` words apart, everything from
    its first to its last word repeats at that distance, which is a run. At the distance of the
    smallest period no other suffix of the set lies between the two, so the neighbours in each
    class are all that needs a look, and only where some neighbour is close enough. The smaller
    set is added to the larger one.
    """
    if len(a.places) < len(b.places):
        a, b = b, a
    for left, places in b.classes.items():
        for i in places:
            if _neighbours(a.places, i, common):
                for other_left, others in a.classes.items():
                    if other_left != left:
                        for j in _neighbours(others, i, common):
                            pairs.append((min(i, j), common + abs(i - j), abs(i - j)))
    for left, places in b.classes.items():
        known = a.classes.setdefault(left, places)
        for i in places:
            insort(a.places, i)
            if known is not places:
                insort(known, i)
    return a


def _maximal_pairs(suffixes: list[int], common: list[int], left: list[int]) -> list[tuple[int, int, int]]:
    """First place, length and distance of maximal pairs that repeat, from the leaves up.

    ``suffixes`` is sorted, ``common[k]`` is the number of words that suffix ``k`` shares with the
    one before it, and ``left[k]`` the word before it. Suffixes with a long common start form an
    interval within the interval of those with a shorter one. An interval is closed when the
    common start gets shorter; its suffixes then belong to the interval around it.
    """
    pairs: list[tuple[int, int, int]] = []
    open_intervals: list[tuple[int, _Interval]] = []
    for k, place in enumerate(suffixes):
        last = _Interval([place], {left[k]: [place]})
        shared = common[k + 1] if k + 1 < len(suffixes) else 0
        while open_intervals and open_intervals[-1][0] >= shared:
            length, inside = open_intervals.pop()
            last = _unite(inside, last, length, pairs) if length else last
        open_intervals.append((shared, last))
    return pairs


def word_runs(codes: np.ndarray, sizes: np.ndarray, min_length: int) -> np.ndarray:
    """All runs as rows of text number, start, length and period, in this order.

    ``codes`` has a number for each word, text after text, and ``sizes`` the words of each text.
    """
    texts, n = np.arange(len(sizes)), int(codes.max(initial=0)) + 2
    ends = np.cumsum(sizes)
    # words of different texts get different numbers, and a mark of its own closes each text
    marked = np.insert(codes + np.repeat(texts, sizes) * n, ends, texts * n + n - 1)
    levels = _prefix_ranks(marked)
    suffixes = np.empty(len(marked), dtype=np.int64)
    suffixes[levels[-1]] = np.arange(len(marked))
    common = np.zeros(len(marked) + 1, dtype=np.int64)
    common[1:-1] = _common_words(levels, suffixes[:-1], suffixes[1:])
    # a run shares at least half its length with itself one period on
    common[common < (min_length + 1) // 2] = 0
    inner = np.flatnonzero((common[:-1] > 0) | (common[1:] > 0))
    left = np.where(suffixes > 0, marked[suffixes - 1], -1)
    pairs = _maximal_pairs(suffixes[inner].tolist(), common[inner].tolist(), left[inner].tolist())
    found = np.array(pairs, dtype=np.int64).reshape(-1, 3)
    found = found[found[:, 1] >= min_length]
    # a run repeats at multiples of its period too: the smallest distance counts
    found = found[np.lexsort((found[:, 2], found[:, 1], found[:, 0]))]
    new = np.ones(len(found), dtype=bool)
    new[1:] = (found[1:, :2] != found[:-1, :2]).any(axis=1)
    found = found[new]
    starts = ends - sizes + texts
    text = np.searchsorted(starts, found[:, 0], "right") - 1
    runs = np.column_stack([text, found[:, 0] - starts[text], found[:, 1:]])
    return runs[np.lexsort((runs[:, 3], runs[:, 1], runs[:, 0]))]


_RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])


def _find(rows: pa.RecordBatch, min_length: int) -> pa.RecordBatch:
    words, sizes = split_words(rows["text"])
    codes = words.dictionary_encode().indices.to_numpy().astype(np.int64)
    runs = word_runs(codes, sizes, min_length)
    text, start, length, period = runs.T
    first = np.cumsum(sizes) - sizes
    change = np.zeros(len(codes) + 1, dtype=np.int64)
    np.add.at(change, first[text] + start + period, 1)
    np.add.at(change, first[text] + start + length, -1)
    kept = np.cumsum(change)[:-1] == 0
    kept_ends = np.concatenate([[0], np.cumsum(kept)])[np.concatenate([[0], np.cumsum(sizes)])]
    lists = pa.ListArray.from_arrays(kept_ends.astype(np.int32), words.filter(pa.array(kept)))
    run_ends = np.searchsorted(text, np.arange(rows.num_rows + 1)).astype(np.int32)
    values = pa.StructArray.from_arrays([pa.array(x) for x in (start, length, period)], fields=list(_RUN))
    return pa.RecordBatch.from_arrays(
        [
            rows["doc_id"],
            pa.array(sizes, pa.int64()),
            pa.ListArray.from_arrays(run_ends, values),
            pc.binary_join(lists, " "),
        ],
        ["doc_id", "n_words", "runs", "collapsed"],
    )


def periodic_runs(docs: DataFrame, min_length: int = 12) -> DataFrame:
    """The periodic runs of every whole text, and the text without their repetitions.

    A run is a stretch of at least ``min_length`` words in which every word equals the one a
    period before it, at least two periods long, and which no neighbouring word continues. Words
    are what stands between ASCII white space, numbered from 0.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored. Returns one row per row of
    ``docs``: ``doc_id``, ``n_words``, ``runs`` (start, length and smallest period of each, in
    this order) and ``collapsed``, the words joined by single spaces, where only the first period
    of each run is left. NULL and empty texts have no words and no runs; repeated rows each get
    the same result.

    The suffixes of a text are sorted by prefix doubling; suffixes with common starts form a tree
    of intervals. From the bottom up, each interval unites the suffixes of its parts in lists by
    the word to their left. Pairs from different lists are maximal, and those close enough to
    repeat are the runs as they stand. Texts are handled where they are read, without a shuffle,
    in pieces of bounded size; one text is the least that a task holds.
    """

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in by_size(batch, "text", _BYTES_AT_ONCE):
                yield _find(rows, min_length)

    return docs.select("doc_id", "text").mapInArrow(
        find,
        "doc_id long, n_words long, runs array<struct<start: long, length: long, period: long>>,"
        " collapsed string",
    )


def run_digests(found: DataFrame) -> DataFrame:
    """The longest run of each text and digests of all runs and of the collapsed text.

    ``found`` comes from :func:`periodic_runs`. Of equally long runs the first one counts, then
    the one with the smaller period; texts without runs have NULL there. ``exponent_milli`` is
    the length in thousandths of the period, rounded down.
    """
    ranked = F.transform("runs", lambda r: F.struct(r["length"], -r["start"], -r["period"]))
    longest = found.withColumn("longest", F.array_max(ranked))
    length, start, period = (F.col(f"longest.{c}") for c in ("length", "col2", "col3"))
    listed = F.transform("runs", lambda r: F.concat_ws(",", r["start"], r["length"], r["period"]))
    lines = F.concat(F.array_join(listed, "\n"), F.when(F.size("runs") > 0, "\n").otherwise(""))
    return longest.select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        (-start).alias("start"),
        length.alias("length"),
        (-period).alias("period"),
        F.floor(1000 * length / -period).alias("exponent_milli"),
        F.sha2(lines, 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
