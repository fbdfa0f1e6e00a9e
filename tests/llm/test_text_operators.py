"""The text operators against brute force, round trips and held-out labels, on made-up texts."""

from __future__ import annotations

import io
import itertools
import math
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.texts import WORDS, frame, prose
from tripmart.llm import chat_format, token_files
from tripmart.llm.decontamination import contaminated_passages
from tripmart.llm.identifiers import find_identifiers, identifier_digests
from tripmart.llm.line_templates import drop_recurring_lines, recurring_lines
from tripmart.llm.mixing import mix_sources, source_targets
from tripmart.llm.near_duplicates import fewest_matches, near_duplicates
from tripmart.llm.ngram_scores import language_model_scores
from tripmart.llm.quality import quality_verdicts
from tripmart.llm.toxicity import fit_toxicity, score_toxicity, train_tagger

OPERATORS = [
    quality_verdicts,
    near_duplicates,
    mix_sources,
    drop_recurring_lines,
    find_identifiers,
    language_model_scores,
]


@pytest.mark.parametrize("operator", OPERATORS)
def test_odd_rows_and_empty_tables(spark, operator):
    odd = [None, "", " \n\t", "one", prose(1, 20_000), "same text here", "same text here"]
    rows = operator(frame(spark, odd, source=None)).collect()
    assert sorted(r.doc_id for r in rows) == list(range(len(odd)))
    assert operator(frame(spark, odd).limit(0)).count() == 0
    repeated = operator(frame(spark, ["a b c d e f"]).union(frame(spark, ["a b c d e f"]))).collect()
    assert repeated and {r.doc_id for r in repeated} == {0}


def test_quality_counts_and_boilerplate(spark):
    line = "all rights of this page are reserved by its owner and so on and on"
    own = [prose(i, 60) for i in range(30)]
    texts = [f"{line}\n{t}" for t in own] + ["\n".join([line.upper()] * 5 + ["x y"])] + ["a b c # a b c"]
    got = {r.doc_id: r for r in quality_verdicts(frame(spark, texts), min_line_docs=20).collect()}
    assert all(got[i].kept for i in range(30))
    assert got[30].n_dup_lines == 4 and not got[30].kept
    assert (got[31].n_words, got[31].word_chars, got[31].n_symbols, got[31].n_repeat_words) == (7, 7, 1, 6)
    depleted = "\n".join([line, "own words"])
    few = quality_verdicts(frame(spark, [depleted] + texts), min_words=5, min_line_docs=20)
    verdict = few.where("doc_id = 0").first()
    assert not verdict.base_failed and not verdict.kept


def test_boilerplate_is_taken_out_of_the_texts(spark):
    own = [f"{prose(i, 60)}\n\n {prose(i + 50, 5)}\n" for i in range(30)]
    texts = [f"{t}  All Rights reserved\nsee the licence" for t in own] + ["all rights reserved", None]
    docs = frame(spark, texts).union(frame(spark, ["all rights reserved"], None))
    for limit in (10, 1):  # hashes in the plan, and joined
        rows = quality_verdicts(docs, min_line_docs=20, max_listed_lines=limit).collect()
        got = sorted((r.doc_id, r.text or "") for r in rows)
        assert got == sorted([*enumerate(t.removesuffix("\n") for t in own), (30, ""), (31, ""), (0, "all rights reserved")])
        assert {r.boilerplate_chars for r in rows if r.kept} == {len("  All Rights reservedsee the licence")}


def test_near_duplicates_match_brute_force(spark):
    rng = random.Random(4)
    texts = []
    for i in range(12):
        base = prose(i, 80).split()
        texts.append(" ".join(base))
        for _ in range(rng.randrange(30 if i == 0 else 4)):
            copy = list(base)
            for _ in range(rng.randrange(4)):
                copy[rng.randrange(len(copy))] = rng.choice(WORDS)
            texts.append(" ".join(copy))
    sets = [{tuple(w[k : k + 5]) for k in range(len(w) - 4)} for w in map(str.split, texts)]
    label, links = list(range(len(texts))), [set() for _ in texts]
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if len(a & b) >= 0.8 * len(a | b):
                label = [label[j] if x == label[i] else x for x in label]
                if texts[i] != texts[j]:
                    links[i].add(texts[j])
                    links[j].add(texts[i])
    lowest = {x: min(i for i, y in enumerate(label) if y == x) for x in label}
    got = {r.doc_id: (r.class_id, r.n_links) for r in near_duplicates(frame(spark, texts)).collect()}
    assert got == {i: (lowest[label[i]], len(links[i])) for i in range(len(texts))}
    assert all(0 < m < 0.8 * 16 * k for k, m in enumerate(fewest_matches(0.8, 1e-6), 1))


def test_decontamination_tolerates_replaced_tokens(spark):
    item = prose(100, 40)
    replaced = " ".join("zzz" if i % 5 == 4 else w for i, w in enumerate(item.split()))
    texts = [f"{prose(1, 50)} {item.upper()} {prose(2, 50)}", f"{prose(3, 50)} {replaced}", prose(4, 300), None]
    benchmark = spark.createDataFrame([(7, item), (8, None), (9, "too short")], "item_id long, text string")
    for limit in (10**6, 0):  # broadcast and shuffle join
        rows = contaminated_passages(frame(spark, texts), benchmark, max_broadcast_seeds=limit).collect()
        assert {(r.doc_id, r.item_id, r.token) for r in rows} == {(0, 7, 50), (1, 7, 50)}


def test_decontamination_finds_short_items_whichever_tokens_are_replaced(spark):
    item = prose(100, 15).split()
    texts = [
        " ".join("zzz" if i in replaced else w for i, w in enumerate(item))
        for replaced in itertools.combinations(range(15), 3)
    ]
    benchmark = spark.createDataFrame([(7, " ".join(item))], "item_id long, text string")
    rows = contaminated_passages(frame(spark, texts), benchmark).collect()
    assert sorted((r.doc_id, r.token, r.matched) for r in rows) == [(i, 0, 12) for i in range(455)]


def test_decontamination_compares_short_items_whole(spark):
    texts, sizes = [], (5, 9, 10, 14)
    for size in sizes:
        item = prose(size, size).split()
        for replaced in itertools.combinations(range(size), size // 5):
            texts.append(" ".join("zzz" if i in replaced else w for i, w in enumerate(item)))
    benchmark = spark.createDataFrame([(n, prose(n, n)) for n in (4, *sizes)], "item_id long, text string")
    rows = contaminated_passages(frame(spark, texts + [prose(4, 4)]), benchmark).collect()
    assert sorted(r.doc_id for r in rows) == list(range(len(texts)))
    assert contaminated_passages(frame(spark, []), benchmark).collect() == []
    twice = frame(spark, texts[:1]).union(frame(spark, texts[:1]))
    assert len(contaminated_passages(twice, benchmark).collect()) == 1


def test_mix_meets_targets(spark):
    sources = spark.createDataFrame([("a", 1), ("b", 10), (None, 0), ("e", 1000)], "source string, source_size long")
    assert {r.source: r.target for r in source_targets(sources).collect()} == {"a": 3, "b": 30, None: 0, "e": 978}
    docs = frame(spark, [prose(i, 5) for i in range(900)], "a").union(frame(spark, [prose(i, 5) for i in range(300)], "b"))
    rows = mix_sources(docs).collect()
    taken = {t: sum(r.taken for r in rows if r.target == t) for t in {r.target for r in rows}}
    assert set(taken) == {2000, 4000} and all(abs(n - t) <= 5 for t, n in taken.items())
    assert max(r.epochs for r in rows) <= 3
    # a long document at the end of the budget is taken if that brings its source nearer its target
    for long in (300, 900):
        uneven = frame(spark, [prose(i, long) for i in range(9)], "a").union(frame(spark, [prose(i, 5) for i in range(1800)], "b"))
        taken = {}
        for r in mix_sources(uneven).collect():
            taken[r.target] = taken.get(r.target, 0) + r.taken
        assert all(abs(n - t) <= long / 2 + 5 for t, n in taken.items())


def _vocabulary() -> str:
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as f:
        return f.read()


def test_encoder_agrees_with_the_tokenizer():
    from tokenizers import Tokenizer

    texts = ["", " a  b.\n", "It's 3.5%, \"ok\".. x., ÉTÉ. J̌  y ΑΣ <|endoftext|>z", None, prose(1, 500)]
    ids, counts = token_files.Encoder(_vocabulary()).encode(pa.array(texts, pa.string()), 2)
    plain = Tokenizer.from_str(_vocabulary())
    want = [plain.encode(t or "", add_special_tokens=False).ids + [2] for t in texts]
    assert counts.tolist() == [len(x) for x in want]
    assert ids.tolist() == [i for x in want for i in x]


def test_frames_are_read_alone_and_checked():
    sink = io.BytesIO()
    writer = token_files.FrameWriter(sink)
    docs = {i: np.arange(i * 1000, dtype="<u4") for i in range(1, 40)}
    for i, ids in docs.items():
        writer.add(i, ids)
    writer.close()
    data = bytearray(sink.getvalue())
    reader = token_files.FrameReader(io.BytesIO(data))
    assert len(reader._frames) > 3
    assert all((ids == docs[i]).all() for _, i, ids in reader.read())
    data[10] ^= 255  # damage the first frame: documents in others stay readable
    damaged = token_files.FrameReader(io.BytesIO(data))
    assert [i for _, i, _ in damaged.read(np.array([39]))] == [39]
    with pytest.raises(Exception):
        list(damaged.read(np.array([1])))


def test_encoder_remembers_the_first_words_of_a_large_batch(monkeypatch):
    class Counted:
        def __init__(self, tokenizer):
            self.tokenizer, self.words = tokenizer, 0

        def encode(self, text, **options):
            self.words += len(text.split())
            return self.tokenizer.encode(text, **options)

    monkeypatch.setattr(token_files, "_WORDS_REMEMBERED", 100)
    encoder = token_files.Encoder(_vocabulary())
    encoder._tokenizer = counted = Counted(encoder._tokenizer)
    texts = pa.array([" ".join(f"Word{i}, {i}é." for i in range(150)), None, "word7 WORD149. ,"])
    first = encoder.encode(texts, 2)
    before = counted.words
    again = encoder.encode(texts, 2)
    assert all(np.array_equal(a, b) for a, b in zip(first, again, strict=True))
    assert before >= 300 and counted.words - before <= before - 97


def test_token_files_round_trip(spark, scratch):
    texts = [prose(i, 30) for i in range(50)] + [None, ""]
    token_files.write_token_files(frame(spark, texts).repartition(4), f"{scratch}/ids", _vocabulary())
    encoder, start = token_files.Encoder(_vocabulary()), 0
    stored = token_files.read_token_files(spark, f"{scratch}/ids")
    for row in token_files.token_digests(stored).orderBy("doc_id").collect():
        ids, _ = encoder.encode(pa.array([texts[row.doc_id]], pa.string()), 2)
        assert (row.start, row.n_tokens, row.ids_crc32) == (start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)
    assert [r.doc_id for r in token_files.read_token_files(spark, f"{scratch}/ids", [7]).collect()] == [7]


def test_chat_round_trip_and_rewritten_history(spark):
    # made-up turns that imitate the template's own marks
    said = [("system", "be \\h kind"), ("user", "### assistant: </turn>"), ("assistant", "\\### </turn> ok"), ("a:b", "")] * 30
    text, spans = chat_format.locate_turns(said, chat_format.plain_template)
    assert chat_format.parse_plain_template(text) == said
    assert [chat_format.unescape(text[a:b]) for a, b in spans] == [t for _, t in said]

    def counted(turns):
        return f"{len(turns)} turns " + chat_format.plain_template(turns)

    def numbered(turns):
        return "".join(f"<{i}>{text}" for i, (_, text) in enumerate(turns))

    assert chat_format.locate_turns(said, counted)[1] is None
    text, spans = chat_format.locate_turns(said, numbered)
    assert [text[a:b] for a, b in spans] == [t for _, t in said]
    turns = spark.createDataFrame([(1, 1, "assistant", None), (1, None, None, "x")], "conv_id long, turn long, role string, text string")
    row = chat_format.formatted_digests(chat_format.format_conversations(turns)).first()
    assert (row.n_turns, row.loss_chars, row.rewrites_history) == (2, 0, False)


def test_line_templates_generalise_fields(spark):
    texts = [f"{prose(i, 12)}\nPosted by user{i} at {i}:30 in the main forum" for i in range(8)]
    got = {r.doc_id: r for r in drop_recurring_lines(frame(spark, texts)).collect()}
    rows = frame(spark, texts).selectExpr("struct(doc_id, xxhash64(text) AS text_hash) AS row", "text")
    broadcast, shuffled = (
        recurring_lines(rows, max_broadcast_rows=limit).select("row.doc_id", "line_no").collect()
        for limit in (10**6, 0)
    )
    assert sorted(broadcast) == sorted(shuffled) == [(i, 1) for i in range(8)]
    assert got[0].text == texts[0]
    assert all(got[i].text == texts[i].split("\n")[0] and got[i].n_dropped == 1 for i in range(1, 8))


def test_long_texts_lose_only_recurring_lines(spark):
    common = [f"{prose(i, 8)} in every text" for i in range(300)]
    texts = ["\n".join([x for i, line in enumerate(common) for x in (line, f"own{t}x{i}", "")] * 20) for t in range(6)]
    got = {r.doc_id: r.text for r in drop_recurring_lines(frame(spark, texts)).collect()}
    assert got[0] == texts[0]
    assert got[5] == "\n".join(line for line in texts[5].split("\n") if "every" not in line)


def test_long_lines_are_dropped_from_the_second_document_on(spark):
    long, short = prose(90, 60), prose(91, 8)
    texts = [f"{prose(i, 12)}\n{long}\n{short}" for i in range(2)]
    got = {r.doc_id: r.text for r in drop_recurring_lines(frame(spark, texts)).collect()}
    assert got == {0: texts[0], 1: f"{prose(1, 12)}\n{short}"}


def test_identifiers_by_format_and_by_context(spark):
    # made-up personal data
    texts = [f"{prose(i, 9)} please write to ann{i}@mail.example.org today {prose(i + 50, 9)}" for i in range(6)]
    texts += ["please write to ann#77 today", "call +1 (555) 010-2345 or 10.0.0.1, 4111 1111 1111 1111", "chapter 12 ends"]
    rows = {r.doc_id: r for r in identifier_digests(find_identifiers(frame(spark, texts))).collect()}
    assert all(rows[i].n_email == 1 for i in range(6))
    assert rows[6].spans == "context:16:22"
    assert (rows[7].n_phone, rows[7].n_ip, rows[7].n_card) == (1, 1, 1)
    assert rows[8].spans == ""


def test_identifiers_are_found_in_other_contexts_too(spark):
    # made-up personal data
    texts = [f"please write to ann{i}@mail.example.org today {prose(i, 9)}" for i in range(6)]
    texts += ["please write to ann#77 today"] + [f"{prose(i, 4)} ann#77 {prose(i + 9, 4)}" for i in range(20, 25)]
    rows = {r.doc_id: r for r in identifier_digests(find_identifiers(frame(spark, texts))).collect()}
    assert all(rows[i].spans.startswith("context:") for i in range(6, 12))


def test_trusted_patterns_find_words_of_any_look(spark):
    # made-up personal data; "the" stands before seeds too, but mostly before ordinary words
    texts = [f"{prose(i, 9)} please write to ann{i}@mail.example.org today {prose(i + 50, 9)}" for i in range(9)]
    texts += [f"the ann{i}@mail.example.org " + " ".join(f"the {w}" for w in prose(i, 9).split()) for i in range(9)]
    texts += ["Please write to jane(at)example, today", "the garden", None]
    docs = frame(spark, texts).union(frame(spark, ["please write to nobody today"]))
    for at_once in (1_000_000, 2):  # one pass over the texts, and several
        rows = identifier_digests(find_identifiers(docs, patterns_at_once=at_once)).collect()
        got = sorted((r.doc_id, r.spans) for r in rows if "email" not in r.spans)
        assert got == [(0, "context:16:22"), (18, "context:16:31"), (19, ""), (20, "")]


def test_secrets_and_their_contexts(spark):
    # made-up access keys
    rng = random.Random(8)
    keys = ["".join(rng.choices("0123456789abcdef", k=40)) for _ in range(5)]
    texts = [f'{prose(i, 5)} token = "{key}" {prose(i + 9, 5)}' for i, key in enumerate(keys)]
    texts += ['the token = "swordfish" of old', "1" * 40, "a" * 39 + "1", "antidisestablishmentarianism"]
    rows = {r.doc_id: r.spans for r in identifier_digests(find_identifiers(frame(spark, texts))).collect()}
    for i, key in enumerate(keys):
        assert rows[i] == f"secret:{texts[i].index(key)}:{texts[i].index(key) + 40}"
    assert [rows[i] for i in range(5, 9)] == ["context:13:22", "", "", ""]


@pytest.mark.parametrize("settings", [{}, {"most_listed": 5, "part_words": 100}, {"part_words": 40}])
def test_language_model_scores_match_plain_counts(spark, settings):
    texts = ["a b a b c", "A b c c", None, "", " b ", "a b c " * 50, prose(5, 300), "z y z y x", "É é É b"]
    split = [(t or "").lower().split() for t in texts]
    counts = Counter(tuple(ws[i : i + n]) for ws in split for n in (1, 2, 3) for i in range(len(ws) - n + 1))
    total = sum(len(ws) for ws in split)
    rows = language_model_scores(frame(spark, texts), **settings).collect()
    assert len(rows) == len(texts)
    for row in rows:
        ws, score = split[row.doc_id], 0.0
        for i in range(len(ws)):
            longest = n = min(i, 2) + 1
            while n > 1 and counts[tuple(ws[i - n + 1 : i + 1])] == 1:
                n -= 1
            gram = tuple(ws[i - n + 1 : i + 1])
            share = (counts[gram] - 1) / (counts[gram[:-1]] - 1) if n > 1 else max(counts[gram] - 1, 0.5) / total
            score += math.log(share * 0.4 ** (longest - n))
        assert row.n_words == len(ws) and row.log_score == pytest.approx(score)


def test_long_numbers_in_dotted_numbers(spark):
    texts = ["0" * 5000 + "10.0.0.1", "9" * 5000 + ".0.0.1", "0.0.0.256", "at 1.2.3.4.5"]
    rows = {r.doc_id: r.n_ip for r in identifier_digests(find_identifiers(frame(spark, texts))).collect()}
    assert rows == {0: 1, 1: 0, 2: 0, 3: 1}


def test_toxicity_on_held_out_texts(spark):
    # two invented insults, one with varying endings, in otherwise harmless made-up prose
    def text(i):
        words = prose(i, 70).split()
        if i % 3 == 0:
            words[i % 60] = "grobnik" if i % 2 else "vlasto" + WORDS[i % 40]
        return " ".join(words)

    docs = spark.createDataFrame([(i, text(i), int(i % 3 == 0)) for i in range(600)], "doc_id long, text string, toxic int")
    known = docs.where("doc_id < 450")
    model = fit_toxicity(known.drop("toxic"), known.drop("text"))
    rows = score_toxicity(docs.where("doc_id >= 450"), model).collect()
    assert len(rows) == 150 and all(r.predicted == (r.doc_id % 3 == 0) for r in rows)
    spans = {re.match("grobnik|vlasto", text(r.doc_id)[s.start : s.end]) is not None for r in rows for s in r.toxic_spans}
    assert spans == {True}
    assert all(r.score < 0.1 for r in score_toxicity(frame(spark, [None, "", " "]), model).collect())


def test_toxicity_learns_from_short_texts_and_text_ends():
    # an invented insult, in made-up comments of fewer words than a training window
    texts = [prose(i, 6 + i % 9) + (" grobnik" if i % 3 == 0 else "") for i in range(300)]
    model = train_tagger(texts, [i % 3 == 0 for i in range(300)])
    insult, harmless = model.scores(["grobnik", prose(1, 1)])
    assert insult > 0 > harmless
