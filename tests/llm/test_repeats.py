"""Repeated passages and strings against brute force, on texts made up here."""

import os
import random
import time

import numpy as np
import pytest

from transitlake.llm import suffix_dedup
from transitlake.llm.substring_dedup import cut_repeated_passages
from transitlake.llm.suffix_dedup import blind_trie_order, cut_repeated_bytes, repeated_bytes, suffix_order
from transitlake.session import work_root

SCHEMA = "doc_id bigint, text string, seed int, lo string, spans int, window int"  # the last four must not matter


def corpus(rng: random.Random) -> list[tuple]:
    word = lambda: "".join(rng.choice("abcé") for _ in range(rng.randint(1, 6)))
    text = lambda n: " ".join(word() for _ in range(n))
    shared = [text(60), text(45), text(25)]
    docs = [text(rng.randint(0, 80)) for _ in range(20)]
    docs += [f"{text(rng.randint(0, 15))} {rng.choice(shared)}\n{text(rng.randint(0, 15))}" for _ in range(90)]
    docs += [docs[3], docs[30], docs[30], None, "", " \t ", "a", "Of " * 300, "Of " * 90, shared[0] + "  " + shared[0], shared[1][:-3]]
    base = text(200).split()
    for _ in range(8):  # near copies
        near = list(base)
        for i in rng.sample(range(200), 3):
            near[i] = word()
        docs.append(" ".join(near))
    ids = rng.sample(range(10_000), len(docs))
    return [(i, t, 1, "x", 2, 3) for i, t in zip(ids, docs)]


def expected_words(rows, size=20):
    seen, out = {}, {}
    words = {i: (t or "").encode().split() for i, t, *_ in rows}
    for i in sorted(words):
        gone = [False] * len(words[i])
        for s in range(len(words[i]) - size + 1):
            w = tuple(words[i][s : s + size])
            if w in seen:
                gone[s : s + size] = [True] * size
            seen.setdefault(w, i)
        out[i] = (b" ".join(w for w, g in zip(words[i], gone) if not g).decode(), len(gone), sum(gone))
    return out


def expected_bytes(rows, size=200):
    count, out = {}, {}
    data = {i: (t or "").encode() for i, t, *_ in rows}
    for d in data.values():
        for s in range(len(d) - size + 1):
            count[d[s : s + size]] = count.get(d[s : s + size], 0) + 1
    for i, d in data.items():
        gone = np.zeros(len(d) + 1, bool)
        for s in range(len(d) - size + 1):
            if count[d[s : s + size]] > 1:
                gone[s : s + size] = True
        spans = int((np.diff(gone.astype(int), prepend=0) == 1).sum())
        out[i] = (bytes(b for b, g in zip(d, gone) if not g), len(d), int(gone.sum()), spans)
    return out


@pytest.mark.parametrize("seed", [1, 2])
def test_passages_match_brute_force(spark, seed):
    rows = corpus(random.Random(seed))
    got = {r.doc_id: (r.kept, r.n_words, r.n_removed) for r in cut_repeated_passages(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got == expected_words(rows)


@pytest.mark.parametrize("limit", [64, 3])
def test_strings_match_brute_force(spark, monkeypatch, limit):
    """With the low limit most anchors take the way of very common ones."""
    monkeypatch.setattr(suffix_dedup, "SORTED_UP_TO", limit)
    rows = corpus(random.Random(5))
    got = {r.doc_id: (bytes(r.kept), r.n_bytes, r.n_removed, r.n_spans) for r in cut_repeated_bytes(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got == expected_bytes(rows)


def test_steps_leave_no_shuffle_files(spark):
    """They would add up to a multiple of the corpus."""
    spark._jvm.System.gc()
    folders = [str(f) for f in spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().localDirs()]
    held = lambda: {name for folder in folders for _, _, names in os.walk(folder) for name in names if name.startswith("shuffle_")}
    before = held()
    spans = repeated_bytes(spark.createDataFrame(corpus(random.Random(6)), SCHEMA))
    end = time.time() + 20  # Spark removes them in the background
    while held() - before and time.time() < end:
        time.sleep(0.2)
    assert not held() - before and spans.count()


def test_short_phrases_in_common_are_not_kept(spark):
    """30 different texts, made up here, that all quote one phrase of 45 bytes."""
    rng = random.Random(7)
    other = lambda: "".join(rng.choice("abcdefghij ") for _ in range(400))
    rows = [(i, f"{other()}the quick brown fox jumps over the lazy dog, {other()}") for i in range(30)]
    before = set(os.listdir(work_root(spark)))
    assert repeated_bytes(spark.createDataFrame(rows, "doc_id bigint, text string")).count() == 0
    (folder,) = set(os.listdir(work_root(spark))) - before
    assert spark.read.parquet(f"{work_root(spark)}/{folder}/runs").count() == 0


@pytest.mark.parametrize("cut", [cut_repeated_passages, cut_repeated_bytes])
def test_no_documents(spark, cut):
    assert cut(spark.createDataFrame([], SCHEMA)).collect() == []


def test_repeated_rows_of_one_document_do_not_remove_each_other(spark):
    text = " ".join(f"w{i}" for i in range(40))
    got = cut_repeated_passages(spark.createDataFrame([(1, text), (1, text)], "doc_id bigint, text string")).collect()
    assert [(r.n_words, r.n_removed) for r in got] == [(40, 0), (40, 0)]


def test_blind_trie_sorts():
    rng = random.Random(3)
    for _ in range(300):
        texts = [bytes(rng.choice(b"ab\0") for _ in range(rng.randint(0, 9))) for _ in range(rng.randint(1, 12))]
        assert [texts[i] for i in blind_trie_order(texts)] == sorted(texts)


def test_suffixes_sort_within_groups():
    rng = random.Random(4)
    data = np.frombuffer(bytes(rng.choice(b"ab") for _ in range(400)) * 2, np.uint8)
    start = np.array([rng.randrange(800) for _ in range(200)])
    end = np.minimum(start + np.array([rng.randint(0, 120) for _ in range(200)]), 800)
    group = np.array([rng.randrange(5) for _ in range(200)])
    order = suffix_order(data, start, end, group)
    keys = [(group[i], data[start[i] : end[i]].tobytes()) for i in order]
    assert keys == sorted(keys) and sorted(order) == list(range(200))
