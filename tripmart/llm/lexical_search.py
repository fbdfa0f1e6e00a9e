"""Ranked full-text search: the best documents for each of many queries, exactly."""

from __future__ import annotations

import heapq
import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import batched

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripmart.llm.batches import by_size, split_words
from tripmart.llm.expressions import checkpointed

_BYTES_AT_ONCE = 4 << 20
_TERMS_IN_TREE = 2_000_000  # distinct terms of its documents, added up: bounds a task's memory
_LEAF = 100  # documents
_NO_TERM = bytes(c for c in range(128) if not chr(c).isalnum())
_TO_SPACES = bytes.maketrans(_NO_TERM, b" " * len(_NO_TERM))


def terms(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """The terms of all ``texts``, text after text, and how many each has.

    A term is a run of ASCII letters, digits and characters beyond ASCII; A to Z are lowered.
    """
    lower = pc.ascii_lower(pc.fill_null(texts, ""))
    _, offsets, data = lower.buffers()
    plain = pa.py_buffer((data.to_pybytes() if data else b"").translate(_TO_SPACES))
    return split_words(pa.Array.from_buffers(pa.string(), len(lower), [None, offsets, plain], 0, lower.offset))


@dataclass(frozen=True)
class Statistics:
    """What scores need to know about all documents, and the rules of scoring.

    ``saturation`` is in tenths: how fast further occurrences of a term stop to count.
    ``length_percent`` is how far long documents are marked down.
    """

    documents: int
    terms: int
    saturation: int
    length_percent: int

    def weight(self, containing: int) -> int:
        """The weight of a term that so many documents contain."""
        return math.floor(1000 * math.log((2 * self.documents + 2) / (2 * containing + 1)))

    def frequency(self, counts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """What ``counts`` occurrences are worth in documents of ``lengths`` terms."""
        distinct, which = np.unique(lengths, return_inverse=True)
        b = self.length_percent
        # Python's integers: these products may exceed 64 bits
        norms = [100 - b + b * int(n) * self.documents // self.terms for n in distinct]
        norm = np.array(norms, dtype=np.int64)[which]
        return 1_000_000_000 * counts // (1000 * counts + self.saturation * norm)


@dataclass(frozen=True)
class Queries:
    """Several queries as sparse vectors: the terms of query ``i`` start at ``starts[i]``."""

    starts: np.ndarray
    terms: np.ndarray
    counts: np.ndarray

    def __len__(self) -> int:
        return len(self.starts)

    def dot(self, vector: np.ndarray) -> np.ndarray:
        """The inner product of each query with a dense vector."""
        return np.add.reduceat(self.counts * vector[self.terms], self.starts)


class BallTree:
    """Documents in nested balls, with an upper bound of every query's score in each ball.

    ``sizes`` has the number of distinct terms of each document, at least one; ``terms`` and
    ``values`` list them with their frequency worth, document after document. A query's score
    is its inner product with a document whose values are multiplied by the terms' ``weights``.
    No document in a ball can exceed the product with its centre plus the query's length times
    the radius. Both are computed in floating point and rounded up by more than their error.
    """

    def __init__(
        self, sizes: np.ndarray, terms: np.ndarray, values: np.ndarray, weights: np.ndarray, queries: Queries
    ):
        self._queries, self._dimensions = queries, len(weights)
        self._lengths = np.sqrt(np.add.reduceat(queries.counts.astype(float) ** 2, queries.starts))
        self.rows = np.arange(len(sizes))
        self._sizes, self._terms = sizes, terms
        self._weighted = values * weights[terms].astype(float)
        self._squares = np.add.reduceat(self._weighted**2, np.cumsum(sizes) - sizes)
        #: first and last row, children if it has any, and the bound for each query
        self.balls: list[tuple[int, int, list[int], np.ndarray]] = []
        self._build(0, len(sizes))
        order = self._places(self.rows)
        self.terms, self.values = terms[order], values[order]
        self.ends = np.concatenate([[0], np.cumsum(sizes[self.rows])])

    def _places(self, rows: np.ndarray) -> np.ndarray:
        """Where the terms of ``rows`` lie, in order."""
        sizes = self._sizes[rows]
        ends = np.cumsum(sizes)
        first = (np.cumsum(self._sizes) - self._sizes)[rows]
        return np.repeat(first - (ends - sizes), sizes) + np.arange(ends[-1])

    def _build(self, start: int, end: int) -> int:
        rows = self.rows[start:end]
        places = self._places(rows)
        terms, values = self._terms[places], self._weighted[places]
        starts = np.cumsum(self._sizes[rows]) - self._sizes[rows]
        squares = self._squares[rows]

        def distances(point: np.ndarray, square: float) -> np.ndarray:
            return squares - 2 * np.add.reduceat(values * point[terms], starts) + square

        centre = np.bincount(terms, values, self._dimensions) / len(rows)
        from_centre = distances(centre, centre @ centre)
        radius = math.sqrt(max(from_centre.max(), 0) + 1e-9 * (squares.max() + centre @ centre))
        bounds = (self._queries.dot(centre) + self._lengths * radius) * (1 + 1e-9) + 1
        number, children = len(self.balls), []
        self.balls.append((start, end, children, bounds))
        if len(rows) > _LEAF:
            # halves by nearness to one of two documents far apart
            ends = []
            for _ in range(2):
                far = int(from_centre.argmax())
                point = np.zeros(self._dimensions)
                own = slice(starts[far], starts[far] + self._sizes[rows[far]])
                point[terms[own]] = values[own]
                from_centre = distances(point, squares[far])
                ends.append(from_centre)
            half = len(rows) // 2
            self.rows[start:end] = rows[np.argpartition(ends[0] - ends[1], half)]
            children += [self._build(start, start + half), self._build(start + half, end)]
        return number

    def search(self, query: int, weights: np.ndarray, best: list[tuple[int, int]], ids: np.ndarray, k: int) -> None:
        """Bring ``best``, a heap of up to ``k`` scores and negative ids, up to date for a query."""
        q = self._queries
        end = q.starts[query + 1] if query + 1 < len(q) else len(q.terms)
        own = slice(q.starts[query], end)
        factors = np.zeros(self._dimensions, dtype=np.int64)
        factors[q.terms[own]] = q.counts[own] * weights[q.terms[own]]
        waiting = [(-self.balls[0][3][query], 0)]
        while waiting:
            bound, number = heapq.heappop(waiting)
            if len(best) == k and -bound < best[0][0]:
                return
            start, end, children, _ = self.balls[number]
            for child in children:
                heapq.heappush(waiting, (-self.balls[child][3][query], child))
            if not children:
                part = slice(self.ends[start], self.ends[end])
                products = factors[self.terms[part]] * self.values[part]
                scores = np.add.reduceat(products, self.ends[start:end] - self.ends[start])
                least = best[0][0] if len(best) == k else 1
                for i in np.flatnonzero(scores >= max(least, 1)):
                    found = (int(scores[i]), -int(ids[self.rows[start + i]]))
                    if len(best) < k:
                        heapq.heappush(best, found)
                    else:
                        heapq.heappushpop(best, found)


def _vectors(batches: Iterator[pa.RecordBatch], known: list[str]) -> Iterator[pa.RecordBatch]:
    """The number of terms of each document, and which of the known ones occur how often."""
    known_terms = pa.array(known, pa.string())
    for batch in batches:
        for rows in by_size(batch, "text", _BYTES_AT_ONCE):
            words, sizes = terms(rows["text"])
            encoded = words.dictionary_encode()
            number = pc.fill_null(pc.index_in(encoded.dictionary, known_terms), -1).to_numpy()
            term = number[encoded.indices.to_numpy()] if len(words) else np.empty(0, np.int64)
            document = np.repeat(np.arange(rows.num_rows), sizes)
            key = document[term >= 0] * len(known) + term[term >= 0]
            key, counts = np.unique(key, return_counts=True)
            ends = np.searchsorted(key, np.arange(rows.num_rows + 1) * len(known)).astype(np.int32)
            lists = [
                pa.ListArray.from_arrays(ends, pa.array(x.astype(np.int32))) for x in (key % max(len(known), 1), counts)
            ]
            yield pa.RecordBatch.from_arrays(
                [rows["doc_id"], pa.array(sizes, pa.int64()), *lists], ["doc_id", "n_terms", "terms", "counts"]
            )


def _best_in_task(
    batches: Iterator[pa.RecordBatch], queries: Queries, weights: np.ndarray, stats: Statistics, k: int
) -> Iterator[pa.RecordBatch]:
    """The ``k`` best documents of a task's share for each query."""
    best: list[list[tuple[int, int]]] = [[] for _ in range(len(queries))]

    def search(rows: pa.Table) -> None:
        lists = rows["terms"].combine_chunks()
        sizes = np.diff(lists.offsets.to_numpy())
        counts = rows["counts"].combine_chunks().flatten().to_numpy().astype(np.int64)
        values = stats.frequency(counts, np.repeat(rows["n_terms"].to_numpy(), sizes))
        tree = BallTree(sizes, lists.flatten().to_numpy(), values, weights, queries)
        ids = rows["doc_id"].to_numpy()
        for query in range(len(queries)):
            tree.search(query, weights, best[query], ids, k)

    held, n_held = [], 0
    for batch in batches:
        for start in range(0, batch.num_rows, 1000):
            rows = batch.slice(start, 1000)
            rows = rows.filter(pc.greater(pc.list_value_length(rows["terms"]), 0))
            held.append(rows)
            n_held += len(rows["terms"].flatten())
            if n_held >= _TERMS_IN_TREE:
                search(pa.Table.from_batches(held))
                held, n_held = [], 0
    if n_held:
        search(pa.Table.from_batches(held))
    found = [(query, -i, score) for query, heap in enumerate(best) for score, i in heap]
    columns = zip(*found, strict=True) if found else ([], [], [])
    yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["query", "doc_id", "score"])


def ranked_search(
    docs: DataFrame,
    items: DataFrame,
    k: int = 10,
    saturation: int = 8,
    length_percent: int = 75,
    items_at_once: int = 1000,
) -> DataFrame:
    """The ``k`` documents that match each item best, by rare terms they have in common.

    ``docs`` has ``doc_id`` and ``text``, ``items`` has ``item_id`` and ``text``; other columns are
    ignored. A term counts the more, the fewer documents have it and the shorter the document is;
    further occurrences count less and less. Scores are exact integers (see :class:`Statistics`).
    Returns ``item_id``, ``rank`` from 1, ``doc_id`` and ``score``, for scores above 0; equal
    scores rank by ``doc_id``.

    NULL and empty texts match nothing. Rows of one ``item_id`` with different texts are one item
    with the terms of all. Rows that repeat a document are documents of their own.

    Items are taken in blocks of ``items_at_once``, whose terms every task gets. For each block,
    documents become vectors of the block's terms, stored once. Each task keeps its documents in
    ball trees of bounded size, searches these best-first and passes on ``k`` documents per item.
    """
    texts = items.groupBy("item_id").agg(F.array_join(F.collect_set("text"), " ").alias("text"))
    results = None
    for block in batched(texts.toLocalIterator(), items_at_once):
        found = _search_block(docs, [tuple(r) for r in block], k, saturation, length_percent)
        if found is not None:
            results = found if results is None else results.unionByName(found)
    if results is None:
        return items.select("item_id").limit(0).selectExpr("item_id", "0 AS rank", "0L AS doc_id", "0L AS score")
    return results


def _search_block(
    docs: DataFrame, items: list[tuple], k: int, saturation: int, length_percent: int
) -> DataFrame | None:
    """The best documents for a block of items; None if the items or the documents have no terms."""
    spark = docs.sparkSession
    words, sizes = terms(pa.array([text for _, text in items], pa.string()))
    encoded = words.dictionary_encode()
    known, numbers = encoded.dictionary.to_pylist(), encoded.indices.to_numpy()
    ends = np.cumsum(sizes)
    counted = [Counter(numbers[end - size : end].tolist()) for size, end in zip(sizes, ends, strict=True)]
    asked = [(item_id, counts) for (item_id, _), counts in zip(items, counted, strict=True) if counts]
    if not asked:
        return None
    lengths = np.array([len(c) for _, c in asked])
    queries = Queries(
        np.cumsum(lengths) - lengths,
        np.array([t for _, c in asked for t in c], dtype=np.int64),
        np.array([n for _, c in asked for n in c.values()], dtype=np.int64),
    )
    vectors = checkpointed(
        docs.select("doc_id", "text").mapInArrow(
            lambda batches: _vectors(batches, known),
            "doc_id long, n_terms long, terms array<int>, counts array<int>",
        )
    )
    total = vectors.agg(F.count_if(F.col("n_terms") > 0).alias("documents"), F.sum("n_terms").alias("terms")).first()
    if not total["terms"]:
        return None
    stats = Statistics(total["documents"], total["terms"], saturation, length_percent)
    containing = vectors.select(F.explode("terms").alias("term")).groupBy("term").count()
    weights = np.zeros(len(known), dtype=np.int64)
    for term, count in containing.toLocalIterator():  # at most one row for each term of the block
        weights[term] = stats.weight(count)
    best = vectors.mapInArrow(
        lambda batches: _best_in_task(batches, queries, weights, stats, k), "query long, doc_id long, score long"
    )
    rank = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "doc_id"))
    ids = spark.createDataFrame([(i, item_id) for i, (item_id, _) in enumerate(asked)], "query long, item_id long")
    ranked = best.withColumn("rank", rank).where(F.col("rank") <= k)
    return ranked.join(F.broadcast(ids), "query").select("item_id", "rank", "doc_id", "score")
