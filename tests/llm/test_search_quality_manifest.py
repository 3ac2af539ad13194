"""Ranked search and the manifest against brute force, quality on held-out texts."""

import math
import random
import re
from collections import Counter
from hashlib import sha256

import numpy as np
import pytest

from transitlake.llm import lexical_search, manifest, quality

ODD = [None, "", " ", "\n", "ÀB ab À-b à1", "x" * 5000, "the " * 4000, "a\nb", "a\nb", "\U0001f600 !? 7"]


def brute_ranks(docs, items, top):
    split = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    held = [(i, Counter(split(t))) for i, t in docs]
    df = Counter(w for _, c in held for w in c)
    n, length = sum(bool(c) for _, c in held), sum(sum(c.values()) for _, c in held)
    out = []
    for item in {i for i, _ in items}:
        query = {w for i, t in items if i == item for w in split(t) if w in df}
        found = []
        for doc, c in held:
            m = 10 + 90 * sum(c.values()) * n // max(length, 1)
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * df[w] + 1))) * (10**9 * c[w] // (1000 * c[w] + 8 * m)) for w in query if c[w])
            found += [(-score, doc is not None, doc)] if score else []
        out += [(item, k + 1, doc, -s) for k, (s, _, doc) in enumerate(sorted(found, key=lambda x: (x[0], x[1], x[2] or 0))[:top])]
    return out


@pytest.mark.parametrize("block,bundle,size", [(4096, 20_000, 300), (100, 6, 300)])
def test_ranks_by_brute_force(spark, monkeypatch, block, bundle, size):
    """Small blocks and bundles send queries through many groups."""
    monkeypatch.setattr(lexical_search, "BLOCK_DOCS", block)
    monkeypatch.setattr(lexical_search, "BUNDLE_ITEMS", bundle)
    rng = random.Random(3)
    words = [f"{rng.choice('abcdefgh')}{i % 97}" for i in range(600)]
    text = lambda n: " ".join(words[min(int(rng.expovariate(0.02)), 599)] for _ in range(n))
    docs = [(i, text(rng.randint(1, 60))) for i in range(size)] + [(1000 + i, t) for i, t in enumerate(ODD)]
    docs += [(None, docs[5][1]), (7, docs[7][1]), (2000, docs[9][1]), (2001, docs[9][1])]
    items = [(i, text(rng.randint(1, 20))) for i in range(12)] + [(50, None), (51, "unknownword"), (52, "THE à1"), (3, "b17"), (None, "a0")]
    frame = lambda rows, key: spark.createDataFrame([(*r, "x") for r in rows], f"{key} bigint, text string, terms string")
    got = lexical_search.rank_documents(frame(docs, "doc_id"), frame(items, "item_id"), 5).collect()
    assert Counter(map(tuple, got)) == Counter(brute_ranks(docs, items, 5))


def test_ranks_without_rows(spark):
    docs, items = (spark.createDataFrame([], f"{k} bigint, text string") for k in ("doc_id", "item_id"))
    some = spark.createDataFrame([(1, "a b")], "item_id bigint, text string")
    assert not lexical_search.rank_documents(docs, some).collect()
    assert not lexical_search.rank_documents(some.withColumnRenamed("item_id", "doc_id"), items).collect()


def brute_proofs(rows):
    digest = lambda *parts: sha256("".join(parts).encode()).hexdigest()
    field = lambda v: "-" if v is None else f"{len(str(v).encode())}:{v}"

    def tree(leaves):
        """The root, and what it becomes with another leaf, with the siblings."""
        levels = [leaves]
        while len(levels[-1]) > 1:
            levels.append([digest(*levels[-1][i : i + 3]) for i in range(0, len(levels[-1]), 3)])

        def walk(i, leaf):
            siblings = ""
            for level in levels[:-1]:
                run = level[i - i % 3 : i - i % 3 + 3]
                siblings += "".join(run[: i % 3] + run[i % 3 + 1 :])
                run[i % 3], i = leaf, i // 3
                leaf = digest(*run)
            return leaf, siblings

        return levels[-1][0], walk

    leaves = [(r[1], r[0], digest(*map(field, r[:5])), digest(*map(field, (*r[:4], r[5])))) for r in rows]
    order = lambda x: (x is not None, x.encode() if isinstance(x, str) else x or 0)
    sources = sorted({x[0] for x in leaves}, key=order)
    groups = {s: sorted((x for x in leaves if x[0] == s), key=lambda x: (order(x[1]), x[2])) for s in sources}
    trees = {s: tree([x[2] for x in groups[s]]) for s in sources}
    root, up = tree([trees[s][0] for s in sources])
    out = []
    for k, s in enumerate(sources):
        for i, (_, doc, leaf, changed) in enumerate(groups[s]):
            sub, below = trees[s][1](i, changed)
            folded, above = up(k, sub)
            out.append((doc, leaf, trees[s][0], root, sha256((below + above).encode()).hexdigest(), folded, folded == root))
    return out


@pytest.mark.parametrize("block", [3, 9, manifest.BLOCK])
def test_proofs_by_brute_force(spark, monkeypatch, block):
    """Small blocks make trees of several levels of blocks."""
    monkeypatch.setattr(manifest, "BLOCK", block)
    rng = random.Random(6)
    names = ["hot", "b", "ü", "", None, *(f"s{i}" for i in range(12))]
    rows = [(i, names[0] if i % 3 else rng.choice(names), rng.choice(["en", None]), rng.choice([3, None]), f"text {i}\nend") for i in range(160)]
    rows += [(500 + i, "odd", None, 1, t) for i, t in enumerate(ODD)] + [(None, "hot", None, None, "x"), (7, "hot", None, None, "again"), (900, "alone", "en", 1, "a")]
    rows = [(*r, r[4].replace("\n", "") if r[4] and (r[0] or 0) % 2 else r[4]) for r in rows]
    docs = spark.createDataFrame([(*r, 1, "x") for r in rows], "doc_id bigint, source string, lang string, n_chars bigint, text string, received string, i int, tree string")
    got = [tuple(r) for r in manifest.document_proofs(docs).collect()]
    assert Counter(got) == Counter(brute_proofs(rows))
    assert {r[-1] for r in got} == {True, False}


def test_proofs_without_rows(spark):
    docs = spark.createDataFrame([], "doc_id bigint, source string, lang string, n_chars bigint, text string, received string")
    assert manifest.document_proofs(docs).collect() == []


def test_quality_of_held_out_texts(spark):
    """Texts with a stretch of junk in them, made up here, against clean ones."""
    rng = random.Random(2)
    word = lambda: "".join(rng.choice(["the", "ing", "er", "on", "ça", "lo"]) for _ in range(rng.randint(1, 3)))

    def text(good):
        words = [word() for _ in range(rng.randint(20, 900))]
        at = rng.randrange(len(words))
        junk = rng.choice([lambda w: w.upper() + "!!", lambda w: w + "$$$", lambda w: "same"])
        return " ".join(words if good else [*words[:at], *map(junk, words[at : at + 150] or words), *words[at + 150 :]])

    rows = [(i, text(i % 4 > 0), int(i % 4 > 0), "x") for i in range(900)]
    odd = [(2000 + i, t, rng.choice([0, None]), "x") for i, t in enumerate(ODD)]
    kind = "doc_id bigint, text string, label int, score string"
    docs, labelled = (spark.createDataFrame(x, kind) for x in (rows + odd + rows[:1], rows[:600] + odd[:2] + rows[:5] + [(None, None, 1, "x"), (9999, None, 0, "x")]))
    found = quality.score_quality(docs, labelled).collect()
    assert len(found) == len(rows) + len(odd) + 1 and all(0 <= r.score <= 1 for r in found)
    by_id = {r.doc_id: r.score for r in found}
    assert np.mean([(by_id[i] >= 0.5) == (i % 4 > 0) for i in range(600, 900)]) > 0.9


def test_quality_without_labels(spark):
    rows = spark.createDataFrame([(1, "some text", None), (None, None, None)], "doc_id bigint, text string, label int")
    assert [r.score for r in quality.score_quality(rows, rows).collect()] == [0.5, 0.5]


def test_passages_do_not_depend_on_other_texts():
    import pyarrow as pa

    texts = ["one two", " \n", "", " lead " + "w " * 250, "last !"]
    x, cuts = quality.passages(pa.array(texts, pa.string()))
    assert np.diff(cuts).tolist() == [1, 1, 1, 3, 1]
    assert np.array_equal(x, np.concatenate([quality.passages(pa.array([t], pa.string()))[0] for t in texts]))
