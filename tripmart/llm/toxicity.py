"""Toxicity: a linear-chain conditional random field that tags toxic words in documents."""

from __future__ import annotations

import functools
import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.llm.near_duplicates import shingles

_EDGES = ".,;:!?\"'()[]"
_WORD = re.compile(r"[^\x20\x09-\x0D]+")
_PREFIXES = (4, 5, 6)
_CHUNK, _CONTEXT = 128, 16
_TEXTS_AT_ONCE = 1000


@functools.lru_cache(maxsize=1 << 17)
def _features(word: str) -> tuple[str, ...]:
    """The word in lower case without punctuation, and its beginnings, which inflected and
    compound forms share."""
    word = word.strip(_EDGES).lower()
    return (word, *(f"{word[:n]}-" for n in _PREFIXES if len(word) >= n)) if word else ()


@dataclass
class ToxicityModel:
    """Weights of features for the state "toxic", and scores of moving between the two states."""

    weights: dict[str, float]
    bias: float
    moves: np.ndarray

    def scores(self, words: list[str]) -> np.ndarray:
        """How much each word speaks for "toxic"."""
        get = self.weights.get
        return np.array([self.bias + sum(get(f, 0.0) for f in _features(w)) for w in words])


def _marginals(scores: np.ndarray, moves: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Forward-backward over many sequences of equal length, one per row of ``scores``.

    Returns the probability of "toxic" at each place and the expected number of moves.
    """
    n, steps = scores.shape
    emit = np.stack([np.ones_like(scores), np.exp(np.clip(scores, -30, 30))], axis=2)
    step = np.exp(moves)
    ahead = np.empty((steps, n, 2))
    behind = np.ones((steps, n, 2))
    for t in range(steps):
        reached = emit[:, t] * (ahead[t - 1] @ step if t else 1.0)
        ahead[t] = reached / reached.sum(axis=1, keepdims=True)
    for t in range(steps - 2, -1, -1):
        left = (behind[t + 1] * emit[:, t + 1]) @ step.T
        behind[t] = left / left.sum(axis=1, keepdims=True)
    both = ahead * behind
    toxic = (both[..., 1] / both.sum(axis=2)).T
    pair = ahead[:-1, :, :, None] * step * (behind[1:] * emit[:, 1:].transpose(1, 0, 2))[:, :, None, :]
    expected = (pair / pair.sum(axis=(2, 3), keepdims=True)).sum(axis=(0, 1))
    return toxic, expected


def _without_copies(texts: list[str]) -> list[int]:
    """Which texts to learn from: none that repeats much of an earlier one.

    A text copied often would make its rare words look typical. Texts that share one of their
    eight lowest shingle hashes overlap.
    """
    seen: set[int] = set()
    kept = []
    for i, text in enumerate(texts):
        lowest = set(np.unique(shingles(pa.array([text], pa.string()), 5)[0])[:8].tolist())
        if seen.isdisjoint(lowest):
            kept.append(i)
        seen |= lowest
    return kept


def train_tagger(texts: list[str], toxic: list[bool], rounds: int = 60) -> ToxicityModel:
    """Fit the field to labelled texts.

    Labels are given for texts, not words, so the words are labelled first: in a toxic text, a
    word is toxic if one of its features occurs in many toxic texts and in practically no
    other. The field is then fitted to sequences of words by gradient ascent on the likelihood.
    """
    kept = _without_copies(texts)
    texts, toxic = [texts[i] for i in kept], [toxic[i] for i in kept]
    found: dict[bool, Counter] = {True: Counter(), False: Counter()}
    split = [_WORD.findall(text) for text in texts]
    for words, label in zip(split, toxic, strict=True):
        found[label].update({f for w in set(words) for f in _features(w)})
    # by chance a rare feature may occur in toxic texts alone; ask for so many that none should
    share = max(sum(toxic), 1) / max(len(toxic), 1)
    enough = max(3, math.log(10 * len(found[True]) + 1) / -math.log(min(share, 0.9)))
    telling = {f for f, n in found[True].items() if n >= enough and n >= 20 * found[False][f]}
    size, rows, marks = 32, [], []
    for words, label in zip(split, toxic, strict=True):
        tags = [label and any(f in telling for f in _features(w)) for w in words]
        for at in range(0, len(words), size):
            if any(tags[at : at + size]) or at == 0 or not label and at % (8 * size) == 0:
                missing = max(at + size - len(words), 0)
                rows.append(words[at : at + size] + [None] * missing)
                marks.append(tags[at : at + size] + [False] * missing)
    if not rows or not telling:
        return ToxicityModel({}, -10.0, np.zeros((2, 2)))
    names: dict[str, int] = {}
    place, feature = [], []
    # as in scoring, "toxic" is impossible at the places that lie after the end of a text
    inside = np.array([[w is not None for w in row] for row in rows])
    for i, word in enumerate(w for row in rows for w in row):
        for f in _features(word or ""):
            place.append(i)
            feature.append(names.setdefault(f, len(names)))
    place_at, feature_at = np.array(place), np.array(feature)
    truth = np.array(marks, dtype=float)
    observed = np.zeros((2, 2))
    np.add.at(observed, (truth[:, :-1].astype(int).ravel(), truth[:, 1:].astype(int).ravel()), 1)
    values = np.zeros(len(names) + 5)
    speed, drift = np.zeros_like(values), np.zeros_like(values)
    values[-5] = -3.0
    for t in range(1, rounds + 1):
        scores = np.bincount(place_at, values[feature_at], minlength=truth.size) + values[-5]
        scores = np.where(inside, scores.reshape(truth.shape), -30.0)
        p, expected = _marginals(scores, values[-4:].reshape(2, 2))
        error = np.where(inside, truth - p, 0.0).ravel()
        gradient = np.concatenate(
            [
                np.bincount(feature_at, error[place_at], minlength=len(names)),
                [error.sum()],
                (observed - expected).ravel(),
            ]
        ) - 0.05 * values
        drift = 0.9 * drift + 0.1 * gradient
        speed = 0.99 * speed + 0.01 * gradient**2
        values += 0.2 * (drift / (1 - 0.9**t)) / (np.sqrt(speed / (1 - 0.99**t)) + 1e-8)
    weights = {f: float(values[i]) for f, i in names.items() if abs(values[i]) > 0.01}
    return ToxicityModel(weights, float(values[-5]), values[-4:].reshape(2, 2))


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, max_texts: int = 4000, seed: int = 3
) -> ToxicityModel:
    """Fit the tagger to at most ``max_texts`` labelled documents, up to a quarter of them toxic.

    ``docs`` has ``doc_id`` and ``text``, ``labels`` has ``doc_id`` and ``toxic`` (0 or 1; rows
    with NULL are left out, and a document with both labels is toxic). The sample is drawn from
    the labels by a hash of ``doc_id``, so reruns agree. Only its ids are sent to the tasks that
    read the texts, and only its texts reach the driver. Where rows repeat a ``doc_id``, the first
    text in order is taken; NULL texts are left out.
    """
    order = F.xxhash64("doc_id", F.lit(seed))
    known = labels.where("toxic in (0, 1)").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    clean, toxic = (
        known.where(F.col("toxic") == label).orderBy(order, "doc_id").limit(most)
        for label, most in ((0, max_texts * 3 // 4), (1, max_texts // 4))
    )
    rows = (
        docs.select("doc_id", "text")
        .join(F.broadcast(clean.unionByName(toxic)), "doc_id")
        .groupBy("doc_id", "toxic")
        .agg(F.min("text").alias("text"))
        .where("text is not null")
        .orderBy("toxic", order, "doc_id")
        .collect()
    )
    return train_tagger([row["text"] for row in rows], [row["toxic"] == 1 for row in rows])


def _tag(batch: pa.RecordBatch, model: ToxicityModel, threshold: float) -> pa.RecordBatch:
    """Scores and toxic spans of a batch of whole texts."""
    texts = pc.fill_null(batch["text"], "")
    split = pc.ascii_split_whitespace(pc.ascii_trim_whitespace(texts))
    words = split.flatten().dictionary_encode()
    scores = model.scores(words.dictionary.to_pylist())[words.indices.to_numpy()]
    offsets = split.offsets.to_numpy() - split.offsets[0].as_py()
    # texts are tagged in chunks that overlap, since words far away have no influence; a score
    # at which "toxic" is impossible fills what lies outside a text
    sizes = np.diff(offsets)
    chunks = -(-sizes // _CHUNK)
    text_of = np.repeat(np.arange(len(sizes)), chunks)
    number = np.arange(chunks.sum()) - np.repeat(np.cumsum(chunks) - chunks, chunks)
    places = (number * _CHUNK)[:, None] + np.arange(-_CONTEXT, _CHUNK + _CONTEXT)[None, :]
    inside = (places >= 0) & (places < sizes[text_of][:, None])
    at = np.where(inside, places + offsets[text_of][:, None], 0)
    toxic, _ = _marginals(np.where(inside, scores[at], -30.0), model.moves)
    own = slice(_CONTEXT, _CONTEXT + _CHUNK)
    marginal = np.zeros(len(scores))
    marginal[at[:, own][inside[:, own]]] = toxic[:, own][inside[:, own]]
    best = np.maximum.reduceat(marginal, offsets[:-1]) if len(sizes) else marginal
    spans: list[list[dict]] = [[] for _ in sizes]
    for i in np.flatnonzero(best >= threshold):
        found = list(_WORD.finditer(texts[int(i)].as_py()))
        for k in np.flatnonzero(marginal[offsets[i] : offsets[i + 1]] >= threshold):
            start, end = found[k].span()
            if spans[i] and not texts[int(i)].as_py()[spans[i][-1]["end"] : start].strip():
                spans[i][-1]["end"] = end
            else:
                spans[i].append({"start": start, "end": end})
    span = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
    return pa.RecordBatch.from_arrays(
        [batch["doc_id"], pa.array(best, pa.float64()), pa.array(spans, span)],
        ["doc_id", "score", "toxic_spans"],
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel, threshold: float = 0.3) -> DataFrame:
    """A toxicity score for each whole text, and the spans that cause it.

    ``docs`` has ``doc_id`` and ``text``. Returns per row ``doc_id``, ``score`` (the highest
    probability, from forward-backward marginals, that a word is toxic), ``predicted`` (1 if the
    score reaches ``threshold``) and ``toxic_spans`` (start and end in code points, adjacent
    words joined). NULL and empty texts score close to 0. Other columns are ignored.
    """

    def tag(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, _TEXTS_AT_ONCE):
                yield _tag(batch.slice(at, _TEXTS_AT_ONCE), model, threshold)

    scored = docs.select("doc_id", "text").mapInArrow(
        tag, "doc_id long, score double, toxic_spans array<struct<start: long, end: long>>"
    )
    predicted = (F.col("score") >= threshold).cast("int")
    return scored.select("doc_id", "score", predicted.alias("predicted"), "toxic_spans")
