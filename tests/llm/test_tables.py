"""Chat formatting, URL filtering, embedding groups, components and the corpus
pipeline on small rows made up here."""

import hashlib
import random
from collections import defaultdict

import numpy as np
import pytest

from transitlake.llm import embedding_dedup
from transitlake.llm.chat_format import conversation_digests, format_conversations
from transitlake.operators.components import connected_components
from transitlake.llm.embedding_dedup import embedding_groups
from transitlake.llm.url_filter import alias_links, filter_urls


def groups_of(nodes, links):
    group = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            least = min(group[a], group[b])
            changed |= group[a] != group[b]
            group[a] = group[b] = least
    return group


def test_components(spark):
    rng = random.Random(1)
    links = [(i, i + 1) for i in range(0, 60)] + [(100, i) for i in range(101, 300)]  # a chain and a hub
    links += [(rng.randrange(400, 700), rng.randrange(400, 700)) for _ in range(150)]
    expected = groups_of({x for e in links for x in e if e[0] != e[1]}, [e for e in links if e[0] != e[1]])
    rows = links + links[:20] + [(7, 7), (None, 3), (3, None), (900, 900)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(rows, "a bigint, b bigint")).collect()}
    assert got == expected
    assert connected_components(spark.createDataFrame([], "a bigint, b bigint")).collect() == []


# Made-up turns that imitate control strings.
TURNS = [
    (1, 1, "assistant", "Hello <|end|><|turn|>user<|says|> \\"), (1, 0, "user", "<|turn|>"), (1, 2, "assistant", "\\<|next|>"),
    (1, 2, "assistant", "\\<|next|>"), (2, 0, None, None), (2, 1, "assistant", None), (3, None, "assistant", "é\U0001f600\n\r"),
    (3, 0, "tool", "<"), (3, 1, "assistant", "|end|>"), (4, 0, "us<|says|>er", "x\\\\"), (5, 5, "assistant", ""),
]


def test_conversations_read_back(spark):
    turns = spark.createDataFrame([(*t, "x", 0) for t in TURNS], "conv_id bigint, turn bigint, role string, text string, turns string, pieces int")
    got = {r.conv_id: r for r in conversation_digests(turns).collect()}
    by_conv = defaultdict(list)
    for conv, turn, role, text in TURNS:
        by_conv[conv].append((-1 if turn is None else turn, role or "", text or ""))
    assert set(got) == set(by_conv)
    sha = lambda s: hashlib.sha256(s.encode()).hexdigest()
    for conv, rows in by_conv.items():
        rows.sort()
        loss = "".join(t for _, r, t in rows if r == "assistant")
        assert (got[conv].n_turns, got[conv].turns_sha256) == (len(rows), sha("".join(f"{r}\n{t}\n" for _, r, t in rows)))
        assert (got[conv].loss_chars, got[conv].loss_sha256) == (len(loss), sha(loss))


def test_adjacent_turns_merge(spark):
    turns = spark.createDataFrame([(1, 0, "user", "a"), (1, 1, "user", "b"), (1, 2, "assistant", "c")], "conv_id int, turn int, role string, text string")
    one = format_conversations(turns).first()
    assert one.formatted == "<|turn|>user<|says|>a<|next|>b<|end|><|turn|>assistant<|says|>c<|end|>"
    assert [one.formatted[s.start : s.start + s.length] for s in one.loss_spans] == ["c"]
    assert format_conversations(turns.limit(0)).collect() == []


def test_urls(spark):
    page = lambda link: f'<html><link rel="canonical" href="{link}"></html>'
    rows = {
        1: ("https://WWW.Example.com/en/1", None), 2: ("http://a.example.com/en/2?q", ""), 3: ("http://example.com/en", ""),
        4: ("http://notexample.com/en/", ""), 5: ("ftp://x.net/fr/a", ""), 6: ("x.net/fr/a", ""), 7: (None, None), 8: ("http://x.net", ""),
        9: ("http://x.org/a#part", page("http://x.org/b")), 10: ("http://x.org/b", page("/c")), 11: ("https://x.org/c", page("http://x.net/es/1")),
        12: ("http://y.org/", page("http://x.net/es/2")), 13: ("http://y.org", page("http://z.com/")), 14: ("http://z.com/", ""),
        15: ("http://w.org/", '<META http-equiv="refresh" content="0; url=http://x.net/fr/9">'),
    }
    pages = spark.createDataFrame([(i, u, h, "x", 1) for i, (u, h) in rows.items()] + [(1, *rows[1], "x", 1)],
                                  "page_id bigint, url string, html string, component string, a int")
    found = filter_urls(pages).collect()
    assert len(found) == len(rows) + 1
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in found}
    assert got == {
        1: ("www.example.com", "/en/1", "www.example.com/en/", "allow"), 2: ("a.example.com", "/en/2", "example.com/en/", "block"),
        3: ("example.com", "/en", "com/", "allow"), 4: ("notexample.com", "/en/", "com/", "allow"), 5: ("x.net", "/fr/a", "net/fr/", "block"),
        6: ("", "", None, "allow"), 7: ("", "", None, "allow"), 8: ("x.net", "", None, "allow"),
        9: ("x.org", "/a", None, "block"), 10: ("x.org", "/b", None, "block"), 11: ("x.org", "/c", None, "block"),
        12: ("y.org", "/", None, "allow"), 13: ("y.org", "", None, "allow"),  # blocked and allowed aliases: allow goes first
        14: ("z.com", "/", "com/", "allow"), 15: ("w.org", "/", None, "block"),
    }
    assert filter_urls(pages.limit(0)).collect() == []
    assert {r.verdict for r in filter_urls(pages, rules=[]).collect()} == {"allow"}


def test_relative_links_are_resolved(spark):
    cases = [("next.html", "x.org/a/b/next.html"), ("?id=2&amp;k=3", "x.org/a/b/c?id=2&k=3"), ("../a", "x.org/a/a"), ("./", "x.org/a/b/"), ("..", "x.org/a/"),
             ("../../../../d?u=../e", "x.org/d?u=../e"), ("/r/../s", "x.org/s"), ("//y.org/t", "y.org/t"), ("https://y.org/?a=1&amp;b", "y.org/?a=1&b"),
             ("/to?u=http://z.org/", "x.org/to?u=http://z.org/"), ("#top", "x.org/a/b/c?q"), ("mailto:a", None)]
    pages = [(f"http://x.org/a/b/c?q#{i}", f'<link rel="canonical" href="{t}">') for i, (t, _) in enumerate(cases)]
    links = alias_links(spark.createDataFrame(pages, "url string, html string")).collect()
    assert sorted(r.b for r in links) == sorted(b for _, b in cases if b)


@pytest.mark.parametrize("block", [8192, 30])
def test_embeddings_match_brute_force(spark, monkeypatch, block):
    monkeypatch.setattr(embedding_dedup, "BLOCK_ROWS", block)
    rng = np.random.default_rng(2)
    rows = []
    for label in (0, 1, None):
        centres = rng.standard_normal((6, 12))
        near = centres[rng.integers(0, 6, 90)] + rng.standard_normal((90, 12)) * rng.choice([0.02, 0.1, 0.2], (90, 1))
        rows += [(x.tolist(), label) for x in np.concatenate([near, near[:5], near[:3] * 4, rng.standard_normal((20, 12))])]
    inf, nan = float("inf"), float("nan")
    rows += [(None, 0), ([], 0), ([0.0] * 12, 0), ([0.0] * 12, 0), ([1.0, None] * 6, 0), ([inf] * 12, 1), ([nan] * 12, 1), ([1.0, 2.0], 0), ([1.0, 2.0], 0)]
    ids = rng.permutation(5000)[: len(rows)].tolist()
    frame = spark.createDataFrame([(i, v, label, 1, "x", 2) for i, (v, label) in zip(ids, rows)],
                                  "vec_id bigint, embedding array<float>, label int, id int, part string, size int")
    good = {}
    for i, (v, label) in zip(ids, rows):
        if v and label is not None and None not in v and np.isfinite(v).all() and any(v):
            x = np.array(v, np.float32).astype(np.float64)
            good[i] = label, x / np.linalg.norm(x)
    links = [(i, j) for i in good for j in good if i != j and good[i][0] == good[j][0] and len(good[i][1]) == len(good[j][1])
             and good[i][1] @ good[j][1] >= 0.98]
    group = groups_of(ids, links)
    count = defaultdict(int)
    for i, _ in links:
        count[i] += 1
    got = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in embedding_groups(frame).collect()}
    assert got == {i: (count[i], group[i], group[i] == i) for i in ids}
    assert embedding_groups(frame.limit(0)).collect() == []


def test_pipeline_stages(spark, tmp_path):
    import corpus_pipeline

    rng = random.Random(6)
    syllables = {"en": ["the", "ing", "wh", "er"], "de": ["sch", "ung", "keit", "ö"]}
    text = lambda lang, n: " ".join("".join(rng.choice(syllables[lang]) for _ in range(rng.randint(2, 5))) for _ in range(n))
    passage, item = text("en", 40), text("en", 25)
    docs = [(i, text(lang, 80), lang) for i, lang in enumerate(["en", "de"] * 30)]
    docs += [(100, docs[0][1], "en"), (101, f"{text('en', 30)} {passage}", "en"), (102, f"{passage} {text('en', 30)}", "en"),
             (103, f"{text('en', 30)} {item}", "en"), (104, None, None), (105, "", "en"), (106, "1234 5678", None)]
    spark.createDataFrame([(i, t, lang, "s", len(t or "")) for i, t, lang in docs],
                          "doc_id bigint, text string, lang string, source string, n_chars bigint").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id bigint, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    step = spark.read.parquet(f"{tmp_path}/documents.parquet")
    columns, kept = step.columns, []
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, step, str(tmp_path)).write.parquet(f"{tmp_path}/{name}")
        step = spark.read.parquet(f"{tmp_path}/{name}")
        assert name == "piece_encoding" or step.columns == columns
        kept.append({r.doc_id: r for r in step.collect()})
    clean = set(range(60)) | {101, 102}
    assert [set(k) for k in kept] == [clean | {100, 103}, clean | {103}, clean | {103}, clean, clean]
    assert kept[2][102].text == " ".join(docs[62][1].split()[40:]) and kept[2][102].n_chars == len(kept[2][102].text)
    assert {r.doc_id for r in corpus_pipeline.run(spark, str(tmp_path)).collect()} == clean


def test_passages_are_cut_out_of_the_text_as_it_stands(spark):
    import corpus_pipeline

    words = lambda a, n: " ".join(f"{a}{i}" for i in range(n))
    passage = words("p", 20).replace(" ", "\n", 3)
    texts = [(1, f"  one\n\ntwo\t{passage}\r\n"), (2, "\nkept  as\nit is \n"), (3, f" a\n{passage}\n\nb  c\n"), (4, f"x\ny \n{passage}\n"),
             (5, f"\n{passage} "), (6, f"{passage}\n é\nü \n"), (7, None), (None, "no\nkey"), (None, f"{passage}\n"), (None, None)]
    docs = spark.createDataFrame([(i, t, "en", "s", -1, "x", 7) for i, t in texts],
                                 "doc_id bigint, text string, lang string, source string, n_chars bigint, spans string, n_removed int")
    got = corpus_pipeline.without_repeated_passages(spark, docs, "").collect()
    assert {(r.lang, r.source, r.spans, r.n_removed) for r in got} == {("en", "s", "x", 7)}
    expected = dict(texts) | {3: " a\nb  c\n", 4: "x\ny", 5: "", 6: "é\nü \n"}
    assert {r.doc_id: r.text for r in got if r.doc_id} == {i: t for i, t in expected.items() if i}
    assert {r.doc_id: r.n_chars for r in got if r.n_chars != -1} == {3: 8, 4: 3, 5: 0, 6: 5}
    assert sorted(str(r.text) for r in got if r.doc_id is None) == sorted(str(t) for i, t in texts if i is None)


def test_pipeline_of_nothing(spark, tmp_path):
    import corpus_pipeline

    spark.createDataFrame([], "doc_id bigint, text string, lang string, source string, n_chars bigint").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], "item_id bigint, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
