"""Language-model scores of documents from n-gram counts of the corpus itself."""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.llm.batches import by_size, split_words
from tripmart.llm.expressions import checkpointed

_BYTES_AT_ONCE = 8 << 20
_PART = 2 << 20  # words whose n-grams one task counts
_LISTED = 1 << 20  # the most frequent words, whose counts every task holds (16 MB)
_PAIRS = 50_000  # no more pairs than this can be so common that they are dealt by trigram
_NONE, _ELSEWHERE = np.uint64(0), np.uint64(2**64 - 1)
_RARE = np.uint64(1 << 63)  # set in the hash of a word that is not listed
_NO_DOC = -(2**63)
_PACKED = "part int, size int, packed binary"
_PART_SCORES = pa.schema(
    {
        "part": pa.int32(),
        "size": pa.int32(),
        "packed": pa.binary(),
        "doc_id": pa.int64(),
        "word": pa.int64(),
        "times": pa.int32(),
    }
)


class Listed(NamedTuple):
    """What every task knows of the corpus; words are numbered from 1, most frequent first."""

    hashes: np.ndarray  # sorted
    numbers: np.ndarray  # of the words with these hashes
    counts: np.ndarray  # by number
    total: int
    pairs: np.ndarray  # common pairs of words, sorted
    pair_counts: np.ndarray


def _word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    flat, sizes = split_words(texts)
    encoded = flat.dictionary_encode()
    lowered = np.array(pc.utf8_lower(encoded.dictionary).to_pylist(), dtype=object)
    return pd.util.hash_array(lowered, categorize=False)[encoded.indices.to_numpy()], sizes


def _mix(*parts: np.ndarray) -> np.ndarray:
    """One 64-bit hash of several columns."""
    mixed = np.zeros(len(parts[0]), np.uint64)
    for part in parts:
        mixed = (mixed ^ part) * np.uint64(0x9E3779B97F4A7C15)
        mixed ^= mixed >> np.uint64(32)
    return mixed


def _pair(before: np.ndarray, word: np.ndarray) -> np.ndarray:
    return before << np.uint64(20) | word


def _look_up(keys: np.ndarray, known: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of ``keys`` in the sorted array ``known``, and which of them are there."""
    if not len(known):
        return np.zeros(len(keys), np.int64), np.zeros(len(keys), bool)
    at = np.minimum(np.searchsorted(known, keys), len(known) - 1)
    return at, known[at] == keys


def _occurrences(keys: np.ndarray) -> np.ndarray:
    """For each key, how many of ``keys`` equal it."""
    codes = pd.factorize(keys)[0]
    return np.bincount(codes)[codes] if len(codes) else codes


def _tally(keys: np.ndarray) -> pa.RecordBatch:
    values, counts = np.unique(keys, return_counts=True)
    return pa.record_batch({"key": values.view(np.int64), "n": counts})


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for piece in by_size(batch, "text", _BYTES_AT_ONCE):
            yield _tally(_word_hashes(piece["text"])[0])


def _numbered(texts: pa.Array, listed: Listed) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The words of ``texts`` as numbers, rare ones as hashes; their places in the text; text sizes."""
    hashes, sizes = _word_hashes(texts)
    at, found = _look_up(hashes, listed.hashes)
    ends = np.cumsum(sizes)
    places = np.arange(len(hashes)) - np.repeat(ends - sizes, sizes)
    return np.where(found, listed.numbers[at], hashes | _RARE) if len(hashes) else hashes, places, sizes


def _shifted(words: np.ndarray, places: np.ndarray, by: int) -> np.ndarray:
    """The word ``by`` places earlier in the same text, if any."""
    earlier = np.full(len(words), _NONE)
    earlier[by:] = words[:-by]
    return np.where(places >= by, earlier, _NONE)


def _count_pairs(
    batches: Iterator[pa.RecordBatch], listed: Listed, common: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for piece in by_size(batch, "text", _BYTES_AT_ONCE):
            words, places, _ = _numbered(piece["text"], listed)
            before = _shifted(words, places, 1)
            both = (before != _NONE) & (before <= common) & (words <= common)
            yield _tally(_pair(before[both], words[both]))


def _deal_windows(
    batches: Iterator[pa.RecordBatch], listed: Listed, parts: int
) -> Iterator[pa.RecordBatch]:
    """Every word with the two before it and the one behind it, packed per part of the pairs.

    A window goes where its middle pair goes, so all n-grams around a pair meet in one part. Those
    around a common pair go there in two halves, each dealt by its three words.
    """
    for batch in batches:
        for piece in by_size(batch, "text", _BYTES_AT_ONCE):
            word, places, sizes = _numbered(piece["text"], listed)
            if not len(word):
                continue
            doc = np.repeat(piece["doc_id"].to_numpy().view(np.uint64), sizes)
            before, first = _shifted(word, places, 1), _shifted(word, places, 2)
            behind = np.full(len(word), _NONE)
            behind[:-1] = np.where(places[1:] > 0, word[1:], _NONE)
            part = np.where(before == _NONE, _mix(doc), _mix(before, word))
            small = (before != _NONE) & (before <= _LISTED) & (word <= _LISTED)
            common = small & _look_up(_pair(before, word), listed.pairs)[1]
            windows = np.stack([doc, first, before, word, behind])
            right = windows[:, common]
            right[1] = _ELSEWHERE
            windows[4, common] = _NONE
            part[common] = _mix(first[common], before[common], word[common])
            windows = np.concatenate([windows, right], axis=1)
            yield pa.record_batch(_packed(windows, np.concatenate([part, _mix(*right[2:])]), parts))


def _packed(columns: np.ndarray, hashes: np.ndarray, parts: int) -> dict[str, pa.Array]:
    """Columns of 64-bit numbers as one compressed value for each part that the hashes name.

    Most numbers are small or repeat, so they are compressed byte by byte: all lowest bytes first.
    """
    part = (hashes % np.uint64(parts)).astype(np.int32)
    order = np.argsort(part, kind="stable")
    columns = columns[:, order]
    filled, starts = np.unique(part[order], return_index=True)
    ends = np.append(starts[1:], len(part))
    values = []
    for start, end in zip(starts, ends, strict=True):
        some = np.ascontiguousarray(columns[:, start:end]).view(np.uint8)
        planes = some.reshape(len(columns), end - start, 8).transpose(0, 2, 1)
        values.append(pa.compress(planes.tobytes(), "zstd", asbytes=True))
    return {
        "part": pa.array(filled),
        "size": pa.array((ends - starts).astype(np.int32)),
        "packed": pa.array(values, pa.binary()),
    }


def _unpacked(batches: Iterator[pa.RecordBatch], n_columns: int) -> np.ndarray:
    """All columns that ``_packed`` packed into the values of ``batches``."""
    found = [np.empty((n_columns, 0), np.uint64)]
    for batch in batches:
        for size, packed in zip(batch["size"].to_pylist(), batch["packed"], strict=True):
            planes = pa.decompress(packed.as_buffer(), 8 * n_columns * size, "zstd")
            numbers = np.frombuffer(planes, np.uint8).reshape(n_columns, 8, size).transpose(0, 2, 1)
            found.append(np.ascontiguousarray(numbers).view(np.uint64)[:, :, 0])
    return np.concatenate(found, axis=1)


def _score_part(
    batches: Iterator[pa.RecordBatch], listed: Listed, backoff: float, parts: int
) -> Iterator[pa.RecordBatch]:
    """Count the n-grams of a part and sum the scores they give each document.

    The sums are packed by the hash of the document. Counts of words that are not listed are left
    open: further rows name the document and the ``word`` whose logarithm is to be added ``times``
    times.
    """
    doc, first, before, word, behind = _unpacked(batches, 5)
    if not len(doc):
        return
    pair_count = _occurrences(_mix(before, word))
    small = (before <= _LISTED) & (word <= _LISTED)
    at, common = _look_up(_pair(before, word), listed.pairs)
    common &= small
    pair_count[common] = listed.pair_counts[at[common]]
    score = np.zeros(len(doc))

    # the word behind the pair, if the three occur elsewhere too
    right = np.flatnonzero((before != _NONE) & (behind != _NONE))
    n = _occurrences(_mix(before[right], word[right], behind[right]))
    right, n = right[n > 1], n[n > 1]
    score[right] += np.log((n - 1) / (pair_count[right] - 1))

    # the last word of the pair, if it occurs nowhere else behind the same two words
    own = first != _ELSEWHERE
    left = np.flatnonzero(own & (first != _NONE))
    n = _occurrences(_mix(first[left], before[left], word[left]))
    done = np.zeros(len(doc), bool)
    done[left[n > 1]] = True
    score[left[n == 1]] += math.log(backoff)
    left = own & ~done
    seen = left & (before != _NONE) & (pair_count > 1)
    alone = left & ~seen
    score[seen] += np.log(pair_count[seen] - 1)
    score[alone] += np.where(before[alone] != _NONE, math.log(backoff), 0.0) - math.log(listed.total)
    for rows, words, times in ((seen, before, -1), (alone, word, 1)):
        at = np.flatnonzero(rows)
        known = words[at] <= _LISTED
        counts = listed.counts[words[at[known]].astype(np.int64) - 1]
        score[at[known]] += times * np.log(np.maximum(counts - 1, 0.5))
        rare = at[~known]
        yield _rows(
            doc_id=pa.array(doc[rare].view(np.int64)),
            word=pa.array(words[rare].view(np.int64)),
            times=pa.array(np.full(len(rare), times, np.int32)),
        )

    codes, docs = pd.factorize(doc)
    n_words, sums = np.bincount(codes, own).astype(np.uint64), np.bincount(codes, score).view(np.uint64)
    packed = _packed(np.stack([docs, n_words, sums]), _mix(docs), parts)
    yield _rows(**packed)


def _rows(**columns: pa.Array) -> pa.RecordBatch:
    """Rows of a part's scores; columns not given are NULL."""
    size = len(next(iter(columns.values())))
    return pa.record_batch(
        [columns.get(f.name, pa.nulls(size, f.type)) for f in _PART_SCORES], schema=_PART_SCORES
    )


def _add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per document from the packed sums of all parts."""
    doc, n_words, score = _unpacked(batches, 3)
    codes, docs = pd.factorize(doc)
    yield pa.record_batch(
        {
            "doc_id": docs.view(np.int64),
            "n_words": np.bincount(codes, n_words.astype(np.float64)).astype(np.int64),
            "log_score": np.bincount(codes, score.view(np.float64)),
        }
    )


def _survey(texts: DataFrame, words: DataFrame, most_listed: int, part_words: int) -> tuple[Listed, int]:
    """Counts that every task needs, all of bounded size, and the number of different words."""
    total, different = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    top = words.orderBy(F.desc("n"), "key").limit(most_listed).toArrow()
    hashes, counts = top["key"].to_numpy().view(np.uint64), top["n"].to_numpy()
    order = np.argsort(hashes)
    none = np.empty(0, np.uint64)
    listed = Listed(hashes[order], order.astype(np.uint64) + np.uint64(1), counts, total, none, none)
    least = max(part_words // 4, total // _PAIRS)
    common = int((counts >= least).sum())
    if common:
        tallied = texts.mapInArrow(partial(_count_pairs, listed=listed, common=common), "key long, n long")
        pairs = tallied.groupBy("key").agg(F.sum("n").alias("n")).where(F.col("n") >= least)
        found = pairs.orderBy("key").toArrow()
        listed = listed._replace(
            pairs=found["key"].to_numpy().view(np.uint64), pair_counts=found["n"].to_numpy()
        )
    return listed, different


def language_model_scores(
    docs: DataFrame, backoff: float = 0.4, most_listed: int = _LISTED - 1, part_words: int = _PART
) -> DataFrame:
    """How likely each whole text is under a trigram model of all texts, with stupid backoff.

    ``docs`` has ``doc_id`` (a whole number) and ``text``. A word scores the share of the
    occurrences of the two words before it that it follows. If the three stand together nowhere
    else, it scores ``backoff`` times the same share for the one word before it, and if that pair
    is unique too, ``backoff`` squared times its own share of all words. The first two words of a
    text start with the shorter n-grams, unpunished. One occurrence is taken off every count but
    that of all words, so that a text does not vouch for itself; a word that is unique counts half.

    Returns ``doc_id``, ``n_words``, ``log_score`` (the sum of logarithms) and ``mean_log_score``,
    which compares texts of different length. NULL and empty texts have no words, ``log_score`` 0
    and no mean. Rows that repeat a ``doc_id``, NULL included, are scored as one document. Other
    columns are ignored.

    N-grams are compared by hash. They are dealt to tasks by the hash of a pair of words, which
    holds about ``part_words`` of them, counted there, and their scores summed per document. Pairs
    too common for one task are dealt by trigram. Tasks hold the counts of the ``most_listed`` most
    frequent words (a million at most); counts of all others are joined. Neither number changes
    the result.
    """
    texts = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(_NO_DOC)).alias("doc_id"), "text")
    tallied = texts.select("text").mapInArrow(_count_words, "key long, n long")
    words = checkpointed(tallied.groupBy("key").agg(F.sum("n").alias("n")))
    listed, different = _survey(texts.select("text"), words, most_listed, part_words)
    parts = max(math.ceil(listed.total / part_words), docs.sparkSession.sparkContext.defaultParallelism)
    part_scores = (
        texts.mapInArrow(partial(_deal_windows, listed=listed, parts=parts), _PACKED)
        .repartitionById(parts, "part")
        .mapInArrow(
            partial(_score_part, listed=listed, backoff=backoff, parts=parts),
            f"{_PACKED}, doc_id long, word long, times int",
        )
    )
    rare_words = different > most_listed
    if rare_words:
        part_scores = checkpointed(part_scores)
    sums = part_scores.where("part IS NOT NULL").select("part", "size", "packed")
    scores = sums.repartitionById(parts, "part").mapInArrow(
        _add_up, "doc_id long, n_words long, log_score double"
    )
    if rare_words:
        counts = words.select(F.col("key").bitwiseOR(F.lit(_NO_DOC)).alias("word"), "n")
        added = F.col("times") * F.ln(F.greatest(F.col("n") - 1, F.lit(0.5)))
        open_counts = part_scores.where("word IS NOT NULL").join(counts, "word")
        scores = scores.unionAll(open_counts.select("doc_id", F.lit(0).cast("long"), added))
    empty = texts.select("doc_id", F.lit(0).cast("long").alias("n_words"), F.lit(0.0).alias("log_score"))
    return (
        empty.unionAll(scores)
        .groupBy("doc_id")
        .agg(F.sum("n_words").alias("n_words"), F.sum("log_score").alias("log_score"))
        .select(
            F.nullif("doc_id", F.lit(_NO_DOC)).alias("doc_id"),
            "n_words",
            "log_score",
            F.try_divide("log_score", "n_words").alias("mean_log_score"),
        )
    )
