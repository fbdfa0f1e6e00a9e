"""Personal data in texts: exact formats, and identifiers found through the words around them."""

from __future__ import annotations

import functools
import math
import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.llm.batches import by_size, split_words
from tripmart.llm.expressions import checkpointed

KINDS = ("email", "ip", "card", "phone")
EXTRA_KINDS = ("secret", "context")
SECRET, CONTEXT = len(KINDS), len(KINDS) + 1
_LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_DIGITS = re.compile(r"[0-9]")
_WORD = re.compile(r"[^\x20\x09-\x0D]+")
_KEY = re.compile(r"[A-Za-z0-9+/_=-]+")
_EDGES = ".,;:!?\"'()[]"
_SLOT = "\t"
_BYTES_AT_ONCE = 8 << 20


def _passes_luhn(digits: str) -> bool:
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Looks only around each @, so that long runs of letters cost no repeated scans."""
    free, at = 0, text.find("@")
    while at >= 0:
        before = text[free:at]
        start = free + len(before.rstrip(_LOCAL))
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            yield start, domain.end()
        free = domain.end() if domain else at + 1
        at = text.find("@", free)


def formatted_identifiers(text: str) -> list[tuple[int, int, int]]:
    """Start, number of the kind (see ``KINDS``) and end of all identifiers of known format."""
    found = [(start, 0, end) for start, end in _emails(text)]
    if not _DIGITS.search(text):
        return found
    for m in _IP.finditer(text):
        parts = (p.lstrip("0") or "0" for p in m[0].split("."))
        if all(len(p) <= 3 and int(p) <= 255 for p in parts):
            found.append((m.start(), 1, m.end()))
    for m in _CARD.finditer(text):
        digits = re.sub("[ -]", "", m[0])
        if 14 <= len(digits) <= 19 and _passes_luhn(digits):
            found.append((m.start(), 2, m.end()))
    if "+" in text:
        for m in _PHONE.finditer(text):
            if 10 <= len(_DIGITS.findall(m[0])) <= 15:
                found.append((m.start(), 3, m.end()))
    return sorted(found)


def _looks_secret(word: str) -> bool:
    """Long, without punctuation and as mixed as random letters and digits are, like an access key."""
    if len(word) < 20 or not _KEY.fullmatch(word) or not _DIGITS.search(word) or word.isdigit():
        return False
    shares = [n / len(word) for n in Counter(word).values()]
    return -sum(p * math.log2(p) for p in shares) >= 3


def _inner_span(text: str, start: int) -> tuple[int, int]:
    """The word that starts at ``start``, without punctuation at its ends."""
    word = _WORD.match(text, start)[0]
    inner = word.strip(_EDGES)
    begin = start + word.find(inner)
    return begin, begin + len(inner)


def _patterns(text: str, start: int, end: int) -> list[str]:
    """The two words before a span, the word before and the word after, with a tab for the span.

    Case and punctuation at the ends of words do not count. Words of over 100 characters and those
    further away than 300 form no pattern.
    """
    # the letter stands for the part of the span's own word that lies outside the span
    before = _WORD.findall(text[max(0, start - 300) : start] + "x")[:-1][-2:]
    after = _WORD.findall("x" + text[end : end + 300])[1:2]
    around = [[*before, _SLOT] if len(before) == 2 else [], [*before[-1:], _SLOT], [_SLOT, *after]]
    plain = [[w if w == _SLOT else w.strip(_EDGES).lower() for w in words] for words in around]
    return [" ".join(ws) for ws in plain if len(ws) > 1 and all(0 < len(w) <= 100 for w in ws)]


def _candidates(text: str, known: list[tuple[int, int, int]]) -> Iterator[dict]:
    """Known identifiers, secrets and other words with a digit, each with its patterns."""
    found, free = [(start, end, CONTEXT, True) for start, _, end in known], 0
    for digit in _DIGITS.finditer(text):
        if digit.start() < free:
            continue
        word = max(text.rfind(c, free, digit.start()) for c in " \t\n\x0b\f\r") + 1 or free
        free = _WORD.match(text, word).end()
        start, end = _inner_span(text, word)
        if not any(s < end and start < e for s, _, e in known):
            secret = _looks_secret(text[start:end])
            found.append((start, end, SECRET if secret else CONTEXT, secret))
    for start, end, kind, seed in sorted(found):
        yield {
            "start": start,
            "end": end,
            "kind": kind,
            "seed": seed,
            "value": text[start:end],
            "patterns": _patterns(text, start, end),
        }


class _PatternSearch:
    """Finds the places of given patterns among all words of many texts."""

    def __init__(self, patterns: list[str]) -> None:
        self.patterns = patterns
        split = [p.split(" ") for p in patterns]
        vocabulary = sorted({w for words in split for w in words if w != _SLOT})
        self.vocabulary, self.none = pa.array(vocabulary, pa.string()), len(vocabulary)
        number = {w: i for i, w in enumerate(vocabulary)} | {_SLOT: self.none}
        # numbered by both words before the slot, by "none" and the word before, or the word after and "none"
        pairs = [(ws[1], _SLOT) if ws[0] == _SLOT else [_SLOT, *ws][-3:-1] for ws in split]
        codes = np.array([self._code(number[a], number[b]) for a, b in pairs], np.int64)
        self.order = np.argsort(codes)
        self.codes = codes[self.order]

    def _code(self, first, second):
        return first * (self.none + 1) + second

    def places(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Numbers of patterns and of the words that fill them, and where each text's words end."""
        flat, counts = split_words(texts)
        words = flat.dictionary_encode()
        plain = pc.utf8_lower(pc.utf8_trim(words.dictionary, characters=_EDGES))
        numbers = pc.fill_null(pc.index_in(plain, value_set=self.vocabulary), self.none).to_numpy()
        number = numbers[words.indices.to_numpy()].astype(np.int64)
        ends = np.cumsum(counts)
        at = np.flatnonzero(number < self.none)
        text = np.searchsorted(ends, at, "right")
        first = (ends - counts)[text]
        before = np.where(at > first, number[at - 1], self.none)
        follows, leads = at + 1 < ends[text], at > first
        codes = np.concatenate(
            [
                self._code(self.none, number[at])[follows],
                self._code(before, number[at])[follows & (before < self.none)],
                self._code(number[at], self.none)[leads],
            ]
        )
        slots = np.concatenate([at[follows] + 1, at[follows & (before < self.none)] + 1, at[leads] - 1])
        nearest = np.minimum(np.searchsorted(self.codes, codes), len(self.codes) - 1)
        hit = self.codes[nearest] == codes
        return self.order[nearest[hit]], slots[hit], ends


_FOUND = (
    "doc_id long, row long, base array<struct<start: long, kind: int, end: long>>,"
    " candidates array<struct<start: long, end: long, kind: int, seed: boolean, value: string,"
    " patterns: array<string>>>"
)


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    long, text = pa.int64(), pa.string()
    base = pa.list_(pa.struct([("start", long), ("kind", pa.int32()), ("end", long)]))
    candidate = pa.list_(
        pa.struct(
            [("start", long), ("end", long), ("kind", pa.int32()), ("seed", pa.bool_())]
            + [("value", text), ("patterns", pa.list_(text))]
        )
    )
    for batch in (part for whole in batches for part in by_size(whole, "text", _BYTES_AT_ONCE)):
        texts = [t.as_py() or "" for t in batch["text"]]
        known = [formatted_identifiers(t) for t in texts]
        around = [list(_candidates(t, k)) for t, k in zip(texts, known, strict=True)]
        spans = [[{"start": s, "kind": k, "end": e} for s, k, e in row] for row in known]
        yield pa.RecordBatch.from_arrays(
            [batch["doc_id"], batch["row"], pa.array(spans, base), pa.array(around, candidate)],
            ["doc_id", "row", "base", "candidates"],
        )


def _trusted(
    candidates: DataFrame, rounds: int, min_seeds: int, min_confidence: float
) -> tuple[DataFrame, DataFrame]:
    """Values that stand where known identifiers stand, and the patterns around them.

    Patterns (words beside a value) and values form a graph. A pattern's confidence is the mean
    belief in its values, of which at least ``min_seeds`` must be known; a value is believed as
    far as its best pattern, so that standing elsewhere too does not speak against it. Known
    identifiers keep the belief 1. Beliefs below ``min_confidence`` count as 0, or a pattern would
    confirm itself through its own values. Returned are the values believed after ``rounds`` of
    exchange, and the trusted patterns with ``filled``, how often they stand beside such values.
    """
    places = candidates.select("value", "seed", F.explode("patterns").alias("pattern"))
    edges = checkpointed(
        places.groupBy("value", "pattern").agg(F.max("seed").alias("seed"), F.count("*").alias("n"))
    )
    belief = edges.groupBy("value").agg(F.max(F.col("seed").cast("double")).alias("belief"))
    for _ in range(rounds):
        patterns = checkpointed(
            edges.join(belief, "value")
            .groupBy("pattern")
            .agg(
                F.avg("belief").alias("confidence"),
                F.count_if("seed").alias("seeds"),
                F.sum(F.when(F.col("belief") >= min_confidence, F.col("n"))).alias("filled"),
            )
            .where(F.col("seeds") >= min_seeds)
        )
        belief = checkpointed(
            edges.join(patterns, "pattern", "left")
            .groupBy("value")
            .agg(F.max("seed").alias("seed"), F.max("confidence").alias("best"))
            .select(
                "value",
                F.when(F.col("seed"), 1.0)
                .when(F.col("best") >= min_confidence, F.col("best"))
                .otherwise(0.0)
                .alias("belief"),
            )
        )
    trusted = patterns.where(F.col("confidence") >= min_confidence).select("pattern", "filled")
    return belief.where(F.col("belief") >= min_confidence).select("value"), trusted


def _in_patterns(docs: DataFrame, patterns: DataFrame, min_confidence: float, at_once: int) -> DataFrame:
    """Spans of all words, whatever they look like, that stand in trusted patterns.

    A pattern may surround ordinary words too, so its places are counted over all texts first, and
    only those mostly filled by identifiers are used. Each pass over the texts takes ``at_once``
    patterns, of at most two words of 100 characters, so memory does not grow with their number.
    """
    spans = docs.sparkSession.createDataFrame([], "row long, start long, end long")
    passes = -(-patterns.count() // at_once)
    for number in range(passes):
        part = patterns.where(F.pmod(F.xxhash64("pattern"), F.lit(passes)) == number)
        filled = {r["pattern"]: r["filled"] for r in part.collect()}
        if not filled:
            continue
        search = _PatternSearch(sorted(filled))

        def count(batches: Iterator[pa.RecordBatch], search=search) -> Iterator[pa.RecordBatch]:
            for batch in (b for whole in batches for b in by_size(whole, "text", _BYTES_AT_ONCE)):
                which, times = np.unique(search.places(batch["text"])[0], return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(which), pa.array(times)], ["pattern", "n"])

        places = docs.mapInArrow(count, "pattern long, n long").groupBy("pattern").agg(F.sum("n").alias("n"))
        counted = {search.patterns[r["pattern"]]: r["n"] for r in places.collect()}
        sure = sorted(p for p, n in counted.items() if filled[p] >= min_confidence * n)
        if sure:
            match = functools.partial(_matches, search=_PatternSearch(sure))
            spans = spans.union(docs.mapInArrow(match, "row long, start long, end long"))
    return spans


def _matches(batches: Iterator[pa.RecordBatch], search: _PatternSearch) -> Iterator[pa.RecordBatch]:
    """Spans of the words in the places of the patterns, but for identifiers of known form."""
    fields = pa.schema([("row", pa.int64()), ("start", pa.int64()), ("end", pa.int64())])
    for batch in (part for whole in batches for part in by_size(whole, "text", _BYTES_AT_ONCE)):
        _, slots, ends = search.places(batch["text"])
        slots = np.unique(slots)
        owners, rows = np.searchsorted(ends, slots, "right"), []
        for i in np.unique(owners).tolist():
            text = batch["text"][i].as_py()
            known = formatted_identifiers(text)
            starts = [m.start() for m in _WORD.finditer(text)]
            for k in slots[owners == i] - (ends[i] - len(starts)):
                start, end = _inner_span(text, starts[k])
                taken = any(s < end and start < e for s, _, e in known)
                if start < end and not taken and not _looks_secret(text[start:end]):
                    rows.append({"row": batch["row"][i].as_py(), "start": start, "end": end})
        yield pa.RecordBatch.from_pylist(rows, fields)


def find_identifiers(
    docs: DataFrame,
    rounds: int = 3,
    min_seeds: int = 3,
    min_confidence: float = 0.6,
    patterns_at_once: int = 200_000,
) -> DataFrame:
    """All personal identifiers in each whole text.

    ``docs`` has ``doc_id`` and ``text``. E-mail and IP addresses, card and phone numbers are
    found by their format, and secrets such as access keys by their length and randomness. They are
    the seeds for the rest: the words beside them become patterns. Words with a digit that stand in
    trusted patterns are identifiers of kind ``context`` wherever they occur (see :func:`_trusted`
    for ``rounds``, ``min_seeds`` and ``min_confidence``); other words are, such as user names, where
    they stand in a pattern that identifiers fill at ``min_confidence`` of its places. Statistics
    cover all documents.

    Returns ``doc_id``, ``base`` (spans of known format) and ``extra`` (secrets and spans found by
    context), both arrays of ``start``, ``kind`` and ``end`` in code points. NULL and empty texts
    have none; repeated rows each get the same result; other columns are ignored.
    """
    texts = docs.select("doc_id", "text", F.xxhash64("doc_id", "text").alias("row"))
    found = checkpointed(texts.mapInArrow(_scan, _FOUND))
    candidates = found.select("row", F.explode("candidates").alias("c")).select("row", "c.*")
    values, patterns = _trusted(candidates, rounds, min_seeds, min_confidence)
    others = _in_patterns(texts.select("row", "text"), patterns, min_confidence, patterns_at_once)
    context = F.lit(CONTEXT).alias("kind")
    spans = (
        candidates.where("not seed")
        .join(values, "value")
        .select("row", "start", context, "end")
        .union(candidates.where(F.col("kind") == SECRET).select("row", "start", "kind", "end"))
        .union(others.select("row", "start", context, "end"))
    )
    extra = spans.groupBy("row").agg(
        F.sort_array(F.collect_set(F.struct("start", "kind", "end"))).alias("extra")
    )
    none = F.array().cast("array<struct<start: long, kind: int, end: long>>")
    return found.join(extra, "row", "left").select(
        "doc_id", "base", F.coalesce("extra", none).alias("extra")
    )


def identifier_digests(found: DataFrame) -> DataFrame:
    """Counts per kind, and the spans as text, from :func:`find_identifiers`."""
    names = F.array(*[F.lit(k) for k in (*KINDS, *EXTRA_KINDS)])

    def listed(spans):
        one = F.transform(
            spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])
        )
        return F.array_join(one, ",")

    def count(kind: int):
        return F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long")

    counts = [count(kind).alias(f"n_{name}") for kind, name in enumerate(KINDS)]
    return found.select(
        "doc_id",
        *counts,
        F.sha2(listed(F.col("base")), 256).alias("base_sha256"),
        listed(F.sort_array(F.concat("base", "extra"))).alias("spans"),
        (F.size("base") + F.size("extra")).cast("long").alias("n_identifiers"),
    )
