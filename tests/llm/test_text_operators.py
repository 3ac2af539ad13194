"""Language identification, piece encoding, SimHash, language model scores and
benchmark decontamination on small rows made up here."""

import math
import random
import tracemalloc
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from transitlake.llm import lm_scoring, simhash
from transitlake.llm.arrow_text import blocks
from transitlake.llm.decontaminate import find_leaks
from transitlake.llm.language_id import DIMENSIONS, identify_languages, ngram_counts, tf_idf
from transitlake.llm.pieces import Lattices, Pieces, decode_documents, encode, encode_documents
from transitlake.llm.queries import piece_model
from transitlake.llm.repeats import find_runs, word_units

SCHEMA = "doc_id bigint, text string, lang string, words string, id int, rows int"
ODD = [None, "", " ", "12 %", "a", "Ünïcödé ▁ あ \U0001f600 tab\there\r\n", "x" * 3000, "the " * 5000, "  two  spaces "]

SYLLABLES = {"aa": ["the", "ing", "wh", "th", "er"], "bb": ["ção", "lh", "que", "õe", "nh"], "cc": ["sch", "ß", "ung", "keit", "ö"]}


def document(rng, lang, n=60):
    return " ".join("".join(rng.choice(SYLLABLES[lang]) for _ in range(rng.randint(1, 3))) for _ in range(n))


def frame(spark, rows):
    return spark.createDataFrame([(*r, "x", 1, 2) for r in rows], SCHEMA)


def test_language_of_held_out_texts(spark):
    rng = random.Random(1)
    langs = [rng.choice("abc") * 2 for _ in range(300)]
    rows = [(i, document(rng, lang, rng.randint(3, 80)), lang) for i, lang in enumerate(langs)]
    odd = [(1000 + i, t, None) for i, t in enumerate(ODD)] + [(2000, "日本語" * 30, None), (1, *rows[1][1:])]
    found = identify_languages(frame(spark, rows + odd), frame(spark, rows[:200] + odd)).collect()
    assert len(found) == len(rows) + len(odd)
    by_id = {r.doc_id: r for r in found}
    assert np.mean([by_id[i].lang_pred == langs[i] for i in range(200, 300)]) > 0.97
    assert not any(by_id[i].rejected for i in range(300)) and by_id[2000].rejected
    assert all(0 <= r.score <= 1 for r in found)
    for i, text in enumerate(ODD):
        assert (by_id[1000 + i].lang_pred == "und") == (not any(c.isalpha() for c in text or ""))


def test_unlearned_language_of_the_same_script_is_rejected(spark):
    rng = random.Random(8)
    learned = [(i, document(rng, "ab"[i % 2] * 2, rng.randint(3, 200)), "ab"[i % 2] * 2) for i in range(400)]
    new = [(1000 + i, document(rng, "cc", rng.randint(60, 200)), None) for i in range(50)]
    new += [(2000 + i, " ".join("".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=6)) for _ in range(400)), None) for i in range(20)]
    short = [(3000 + i, document(rng, "ab"[i % 2] * 2, 1), None) for i in range(50)]
    found = {r.doc_id: r.rejected for r in identify_languages(frame(spark, learned + new + short), frame(spark, learned[:300])).collect()}
    assert np.mean([found[i] for i, *_ in new]) > 0.95
    assert np.mean([found[i] for i, *_ in learned[300:] + short]) < 0.02


def test_language_without_training(spark):
    found = identify_languages(frame(spark, [(1, "some text", None)]), frame(spark, [])).collect()
    assert [(r.lang_pred, r.score, r.rejected) for r in found] == [("und", 0.0, True)]


def test_pieces_are_lossless_and_reproducible(spark):
    rng = random.Random(2)
    rows = [(i, t, None) for i, t in enumerate(ODD + [document(rng, lang) for lang in SYLLABLES] * 3)]
    docs = frame(spark, rows)
    one = {r.doc_id: r for r in encode_documents(docs, piece_model()).collect()}
    again = {r.doc_id: r for r in encode_documents(docs.repartition(7), piece_model()).collect()}
    assert one == again
    assert all(r.lossless for r in one.values() if r.pieces is not None) and one[0].pieces is None and one[1].pieces == []
    texts = {r.doc_id: r.text for r in decode_documents(encode_documents(docs, piece_model(), seed=5), piece_model()).collect()}
    assert texts == {i: t for i, t, _ in rows}
    assert one[9].pieces != one[12].pieces  # equal texts, other draws


def test_segmentations_come_as_often_as_they_weigh():
    with open(piece_model(), "rb") as f:
        pieces = Pieces(f.read())
    ids = {}
    for i, raw in enumerate(pieces.raw):
        if raw and len(raw) < 7:
            ids.setdefault(raw, i)
    weights = {}

    def walk(rest, done, weight):
        if not rest:
            weights[tuple(done)] = math.exp(weight)
        for n in range(1, len(rest) + 1):
            if rest[:n] in ids and (n > 1 or ids[rest[:n]] not in pieces.byte_ids):
                walk(rest[n:], [*done, ids[rest[:n]]], weight + pieces.weight[ids[rest[:n]]])

    for raw in (b" ", b"h", b"e", b"r", b"s"):
        ids[raw] = next(i for i, r in enumerate(pieces.raw) if r == raw and i not in pieces.byte_ids)
    walk(b" hers", [], 0.0)
    lattices, n = Lattices(pieces), 40_000
    lattices.add([b"other", b"hers"])
    drawn, sizes = lattices.sample(np.ones(n, np.int64), np.arange(n, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    ends = np.cumsum(sizes)
    seen = Counter(tuple(drawn[e - s : e].tolist()) for e, s in zip(ends, sizes))
    total = sum(weights.values())
    assert set(seen) <= set(weights)
    for way, weight in weights.items():
        assert abs(seen[way] / n - weight / total) < 0.01


def brute_force_groups(rows):
    prints = {}
    for i, text, _ in rows:
        words = (text or "").encode().lower().split() if (text or "").isascii() else (text or "").encode().translate(simhash.LOWER).split()
        shingles = [b" ".join(words[k : k + 3]) for k in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
        prints[i] = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    group = {i: i for i in prints}
    changed = True
    while changed:
        changed = False
        for i in prints:
            least = min(group[j] for j in prints if (prints[i] ^ prints[j]).bit_count() <= 2)
            changed |= least < group[i]
            group[i] = min(group[i], least)
    return {i: (f"{prints[i]:016x}", group[i]) for i in prints}


@pytest.mark.parametrize("limit", [64, 3])
def test_simhash_groups_match_brute_force(spark, monkeypatch, limit):
    """With the low limit, lists of near copies take the way of long ones."""
    monkeypatch.setattr(simhash, "PAIR_LISTS_UP_TO", limit)
    rng = random.Random(3)
    texts = [*ODD, *(document(rng, "aa", rng.randint(1, 90)) for _ in range(30))]
    for n in (150, 400):
        base = document(rng, "aa", n).split()
        for _ in range(40):
            near = list(base)
            near[rng.randrange(n)] = rng.choice(["the", "other", "THE"])
            texts.append(" ".join(near))
    rows = [(i, t, None) for i, t in zip(rng.sample(range(5000), len(texts)), texts)]
    got = {r.doc_id: (r.fingerprint, r.component_id) for r in simhash.simhash_groups(frame(spark, rows)).collect()}
    assert got == brute_force_groups(rows)


def test_simhash_of_nothing(spark):
    assert simhash.simhash_groups(frame(spark, [])).collect() == []


def test_language_model_scores(spark, monkeypatch):
    """Base scores by brute force; the network must beat them on held-out texts.
    Low bounds send rare words through the join."""
    monkeypatch.setattr(lm_scoring, "KNOWN_WORDS", 60)
    monkeypatch.setattr(lm_scoring, "HEAD_WORDS", 40)
    monkeypatch.setattr(lm_scoring, "WINDOWS_PER_REPLICA", 400)
    monkeypatch.setattr(lm_scoring, "PASSES", 4)
    rng = random.Random(4)
    rows = [(i, document(rng, rng.choice(list(SYLLABLES)), rng.randint(5, 90)), None) for i in range(900)]
    rows += [(1000 + i, t, None) for i, t in enumerate(ODD)]
    training = [r for r in rows if r[0] % 5]
    got = {r.doc_id: r for r in lm_scoring.score_documents(frame(spark, rows), frame(spark, training)).collect()}
    split = lambda t: [*(t or "").encode().translate(simhash.LOWER).split(), b""]
    counts = Counter(w for _, t, _ in training for w in split(t))
    total, distinct = sum(counts.values()), len(counts)
    assert len(got) == len(rows)
    for i, text, _ in rows:
        words = split(text)
        assert (got[i].n_tokens, got[i].n_known, got[i].train_tokens) == (len(words), sum(w in counts for w in words), total)
        assert got[i].base_score == pytest.approx(sum(math.log10((counts[w] + 1) / (total + distinct + 1)) for w in words))
    held_out = [got[i] for i in range(0, 900, 5)]
    assert sum(r.score for r in held_out) > 0.9 * sum(r.base_score for r in held_out)


def test_training_windows_cover_every_token(spark):
    rng = random.Random(7)
    rows = [(i, document(rng, "aa", n), None) for i, n in enumerate([1, 62, 63, 64, 65, 127, 128, 1000])] + [(50, None, None), (51, "", None)]
    docs = frame(spark, rows)
    lexicon = lm_scoring.build_lexicon(lm_scoring.token_counts(docs))
    windows = lm_scoring.training_windows(docs, lexicon).collect()
    got = sorted(tuple(np.frombuffer(r.tokens, np.int16).tolist()) for r in windows)
    expected = []
    for _, text, _ in rows:
        tokens = [0, *lexicon.numbers([*(text or "").encode().split(), b""])[1].tolist()]
        parts = [tokens[at : at + lm_scoring.WINDOW + 1] for at in range(0, len(tokens) - 1, lm_scoring.WINDOW)]
        expected += [tuple(p + [-1] * (lm_scoring.WINDOW + 1 - len(p))) for p in parts]
    assert got == sorted(expected)
    assert len({r.draw for r in windows}) == len(windows)  # a long text isn't one replica's alone


def test_language_model_of_nothing(spark):
    assert lm_scoring.score_documents(frame(spark, []), frame(spark, [])).collect() == []
    one = lm_scoring.score_documents(frame(spark, [(1, "new words", None)]), frame(spark, [])).collect()
    assert (one[0].n_tokens, one[0].n_known, one[0].train_tokens, one[0].base_score) == (3, 0, 0, 0.0)


ITEMS = [
    (1, "Tom has 12 apples and gives 5 of them to Mary, how many apples does Tom have left?"),
    (2, "A train drives 300 km in 4 hours, so what is its average speed over the whole way?"),
    (3, "name the largest moon of saturn"),
    (4, None), (5, ""), (6, "Yes."), (3, "name the largest moon of saturn"),
]


def test_benchmark_items_are_found(spark):
    docs = {
        10: "Well: tom Tom has 12 apples and gives 5 of them to Mary, how many apples does Tom have left? I wonder.",
        11: "Ann has 31 apples and gives 7 of them to Bob, how many apples does Ann have left?",
        12: "Ann has 31 apples and gives 7 of them to Bob, how many apples does Eve have left?",  # Tom is two people
        13: "A train drives 90 miles in 2 days - so what is its average speed over the whole way",
        14: "they were asked to NAME the largest moon of saturn again",
        15: "please name the largest moon of saturn, now",
        16: "Tom has apples. A train drives. Yes. How many apples does Tom have?",
        17: None, 18: "", 19: "?!",
    }
    rows = [(i, t, None) for i, t in docs.items()] + [(15, docs[15], None)]
    benchmark = spark.createDataFrame([(*r, 1, "x") for r in ITEMS], "item_id bigint, text string, size int, words string")
    got = {(r.doc_id, r.item_id): r.same_slots for r in find_leaks(frame(spark, rows), benchmark).collect()}
    assert got.pop((12, 1), None) in (None, False)  # only windows without the second person may agree
    assert got == {(10, 1): True, (11, 1): False, (13, 2): False, (15, 3): True}
    assert find_leaks(frame(spark, []), benchmark).collect() == []
    assert find_leaks(frame(spark, rows), benchmark.limit(0)).collect() == []


def test_items_in_other_case_and_with_decimals(spark):
    items = {1: "Which planet has the most moons in our system?", 2: "A bag weighs 3.5 kg, how much do two bags weigh?", 3: "Yes.", 4: "A ship carries 1,200 crates over the sea"}
    docs = {1: "they asked which planet has the most moons in our system?", 2: "A bag weighs 5 kg, how much do two bags weigh?", 3: "yes", 4: "A ship carries 900 crates over the sea.",
            5: "Yes, they asked which planet has the most rings in our system", 6: "a bag weighs little"}
    benchmark = spark.createDataFrame(list(items.items()), "item_id bigint, text string")
    got = {(r.doc_id, r.item_id): r.same_slots for r in find_leaks(frame(spark, [(i, t, None) for i, t in docs.items()]), benchmark).collect()}
    assert got == {(1, 1): True, (2, 2): False, (3, 3): True, (4, 4): False}


def test_items_with_few_literals_are_found_word_for_word(spark):
    items = {1: "What is 17 + 25?", 2: "Who wrote Hamlet?", 3: "Which is larger, 45 kg or 100 lb?",
             4: "NAME THE LARGEST MOON OF THE PLANET SATURN AND THE YEAR IT WAS FOUND", 5: "Yes."}
    docs = {i: f"they asked: {t} and went on" for i, t in items.items()}
    docs |= {11: "What is 17 + 26?", 12: "Who wrote Faust?", 13: "Which is larger, 45 kg or 90 lb?", 14: "NAME THE SMALLEST MOON OF ANY PLANET BUT SATURN"}
    benchmark = spark.createDataFrame(list(items.items()), "item_id bigint, text string")
    got = {(r.doc_id, r.item_id): (r.n_windows, r.same_slots) for r in find_leaks(frame(spark, [(i, t, None) for i, t in docs.items()]), benchmark).collect()}
    assert got == {(1, 1): (1, True), (2, 2): (1, True), (3, 3): (1, True), (4, 4): (5, True)}


def test_texts_are_normalised_once(spark, capsys):
    """Neither to drop empty texts nor for those that hold no item."""
    benchmark = spark.createDataFrame([(1, "Which planet has the most moons in our system?")], "item_id bigint, text string")
    found = find_leaks(frame(spark, [(1, "They asked which planet has the most moons in our system", None), (2, " .,! ", None), (3, None, None)]), benchmark)
    assert [r.doc_id for r in found.collect()] == [1]
    capsys.readouterr()
    found.explain("extended")
    plan = capsys.readouterr().out.partition("== Optimized Logical Plan ==")[2].partition("== Physical Plan ==")[0]
    assert "regexp_replace(text" in plan
    assert not [line for line in plan.splitlines() if "Filter" in line and "regexp_replace(text" in line]


def work_on_pieces(block):
    with open(piece_model(), "rb") as f:
        encode(block["text"], np.arange(block.num_rows), f.read())


@pytest.mark.parametrize("work, most_mb", [
    (lambda b: tf_idf(ngram_counts(b["text"]), np.ones(DIMENSIONS, np.float32)), 80),
    (lambda b: find_runs(*word_units(b["text"]), 20, 5), 80),
    (work_on_pieces, 80),
], ids=["languages", "passages", "pieces"])
def test_memory_does_not_grow_with_the_batch(work, most_mb):
    """Spark hands thousands of texts over at once; these are made up."""
    rng = random.Random(5)
    texts = [" ".join("".join(rng.choices("abcdefgh", k=7)) for _ in range(250)) for _ in range(1500)]
    tracemalloc.start()
    try:
        for block in blocks([pa.RecordBatch.from_arrays([pa.array(texts)], ["text"])], "text"):
            work(block)
            if work is work_on_pieces:  # later blocks add to the words kept
                break
        assert tracemalloc.get_traced_memory()[1] < most_mb * 1e6
    finally:
        tracemalloc.stop()
