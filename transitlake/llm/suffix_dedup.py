"""Suffix-array deduplication: byte strings that occur more than once are cut
from every document, found by sorting suffixes."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from transitlake.llm.arrow_text import SpanHashes, blocks, mix
from transitlake.llm.repeats import byte_units, covered, picked, repeated_runs, run_kinds, with_spans, with_texts
from transitlake.session import job_folder, ship_package, stored

MIN_BYTES = 200
ANCHOR_BYTES = 64
"""Shorter anchors recur by chance, the more so the larger the corpus, and each such run
would be stored and sorted with its surroundings.  Short repeats have shorter anchors."""

SHALLOW_WORDS = 4
"""Multikey quicksort compares so many 8-byte words behind the anchor before blind tries take over."""

SORTED_UP_TO = 64
"""Anchors with more different surroundings than this are compared by hash, all over the cluster."""

STRETCH = 16
"""So many neighbouring windows are compared as one before single windows are."""


def blind_trie_order(texts: list[bytes]) -> list[int]:
    """The places of ``texts`` in sorted order.

    A blind trie keeps branching depths and branch bytes only.  An insertion walks
    down by those bytes without looking at the others, compares once with the leaf
    it meets, and then knows where the text branches off.
    """
    root: list = [len(texts[0]), {-1: None}, [0]]  # depth, children by byte, leaf's texts
    for i, text in enumerate(texts[1:], 1):
        node = root
        while node[2] is None:
            node = node[1].get(text[node[0]] if node[0] < len(text) else -1) or next(iter(node[1].values()))
        leaf = texts[node[2][0]]
        low, high = 0, min(len(text), len(leaf))
        while low < high:  # the common prefix's length
            mid = (low + high + 1) // 2
            low, high = (mid, high) if text[low:mid] == leaf[low:mid] else (low, mid - 1)
        if low == len(text) == len(leaf):
            node[2].append(i)
            continue
        node = root
        while node[2] is None and node[0] < low:
            node = node[1][text[node[0]]]
        branch = text[low] if low < len(text) else -1
        if node[2] is None and node[0] == low:
            node[1][branch] = [len(text), None, [i]]
        else:  # the node moves below a new one that branches here
            old = node.copy()
            node[:] = [low, {leaf[low] if low < len(leaf) else -1: old, branch: [len(text), None, [i]]}, None]
    out, stack = [], [root]
    while stack:
        node = stack.pop()
        if node[2] is not None:
            out += node[2]
        else:
            stack += [node[1][k] for k in sorted(node[1], reverse=True)]
    return out


def suffix_order(data: np.ndarray, start: np.ndarray, end: np.ndarray, group: np.ndarray) -> np.ndarray:
    """Sorts the suffixes ``data[start:end]`` within each group, deep-shallow:
    multikey quicksort on 8-byte words to a shallow depth, for all groups at once,
    then a blind trie for each set of suffixes that are still equal."""
    words = np.lib.stride_tricks.sliding_window_view(np.append(data, np.zeros(8 * SHALLOW_WORDS + 8, np.uint8)), 8)
    order, part = np.argsort(group, kind="stable"), np.sort(group)
    for depth in range(0, 8 * SHALLOW_WORDS, 8):
        left = np.clip(end[order] - start[order] - depth, 0, 8)
        key = np.ascontiguousarray(words[np.minimum(start[order] + depth, len(data))]).view(">u8").ravel().astype(np.uint64)
        spare = ((8 - left) * 8).astype(np.uint64)
        key = np.where(left == 0, np.uint64(0), key >> np.minimum(spare, np.uint64(63)) << np.minimum(spare, np.uint64(63)))
        by = np.lexsort((left, key, part))
        order, key, left, old = order[by], key[by], left[by], part[by]
        part = np.cumsum(np.append(True, (np.diff(old) != 0) | (np.diff(key) != 0) | (np.diff(left) != 0)))
    bounds = np.append(np.flatnonzero(np.diff(part, prepend=-1)), len(part))
    raw = data.tobytes()
    for k in np.flatnonzero(np.diff(bounds) > 1):
        who = order[bounds[k] : bounds[k + 1]]
        deep = blind_trie_order([raw[a:b] for a, b in zip((start[who] + 8 * SHALLOW_WORDS).tolist(), end[who].tolist())])
        order[bounds[k] : bounds[k + 1]] = who[deep]
    return order


def common_length(hashes: SpanHashes, a: np.ndarray, b: np.ndarray, most: np.ndarray, back: bool = False) -> np.ndarray:
    """How many bytes two places have in common, onward or backward, up to ``most``."""
    low, high = np.zeros(len(a), np.int64), most.astype(np.int64)
    while (low < high).any():
        mid = (low + high + 1) // 2
        same = hashes.of(a - mid, a) == hashes.of(b - mid, b) if back else hashes.of(a, a + mid) == hashes.of(b, b + mid)
        low, high = np.where(same, mid, low), np.where(same, high, mid - 1)
    return low


def shared_spans(data: np.ndarray, begin: np.ndarray, anchor: np.ndarray, end: np.ndarray, group: np.ndarray,
                 min_bytes: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, from, to: parts of ``data[begin:end]`` of ``min_bytes`` or more that
    another row of the group also has around its anchor."""
    order = suffix_order(data, anchor, end, group)
    begin, anchor, end, group = begin[order], anchor[order], end[order], group[order]
    hashes = SpanHashes(data)
    near = common_length(hashes, anchor[:-1], anchor[1:], np.minimum((end - anchor)[:-1], (end - anchor)[1:]))
    out = []
    i, right, step = np.arange(len(order)), np.full(len(order), 1 << 30), 0
    while True:
        step += 1
        on = i + step < len(order)
        i, right = i[on], right[on]
        on = group[i] == group[i + step]
        i, right = i[on], right[on]
        right = np.minimum(right, near[i + step - 1])  # what sorted suffixes share is the least between them
        if not len(i):
            break
        most = np.minimum(anchor[i] - begin[i], anchor[i + step] - begin[i + step])
        on = right + most >= min_bytes
        a, b, r = i[on], i[on] + step, right[on]
        left = common_length(hashes, anchor[a], anchor[b], most[on], back=True)
        long = left + r >= min_bytes
        for x in (a[long], b[long]):
            out.append((order[x], anchor[x] - left[long], anchor[x] + r[long]))
    if not out:
        return (np.zeros(0, np.int64),) * 3
    return tuple(map(np.concatenate, zip(*out)))


def _whole_groups(batches: Iterator[pa.RecordBatch], rows: int = 20_000) -> Iterator[pa.Table]:
    """Tables that never part the rows of one seed; the input is sorted by seed."""
    held: list[pa.RecordBatch] = []
    for b in batches:
        held.append(b)
        if sum(x.num_rows for x in held) >= rows:
            t = pa.Table.from_batches(held).combine_chunks()
            seeds = t["seed"].to_numpy()
            cut = int(np.searchsorted(seeds, seeds[-1]))
            if cut:
                yield t.slice(0, cut)
            held = t.slice(cut).to_batches()
    if held:
        yield pa.Table.from_batches(held)


def _bodies(texts: DataFrame, min_bytes: int) -> DataFrame:
    """The picked runs with their bytes; the anchor stands at ``lead``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in blocks(batches, "text"):
            data, offsets = byte_units(b["text"])
            p, raw = picked(b, offsets), data.tobytes()
            bodies = [raw[a:z] for a, z in zip(p["at"].tolist(), (p["at"] + p["more"] + min_bytes).tolist())]
            yield pa.RecordBatch.from_arrays(
                [pa.array(p["seed"]), b["doc_id"].take(pa.array(p["row"])), *(pa.array(p[k]) for k in ("first", "lead", "kinds")), pa.array(bodies, pa.binary())],
                ["seed", "doc_id", "first", "lead", "kinds", "body"])

    return texts.mapInArrow(run, "seed bigint, doc_id bigint, first bigint, lead bigint, kinds bigint, body binary")


def _sorted_matches(bodies: DataFrame, min_bytes: int) -> DataFrame:
    """Spans that bodies with equal anchors share, by sorting their suffixes."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for t in _whole_groups(batches):
            data, offsets = byte_units(t["body"].combine_chunks().cast(pa.large_binary()))
            row, lo, hi = shared_spans(data, offsets[:-1], offsets[:-1] + t["lead"].to_numpy(), offsets[1:],
                                       np.cumsum(np.diff(t["seed"].to_numpy(), prepend=0) != 0), min_bytes)
            shift = t["first"].to_numpy()[row] - offsets[row]
            ids = t["doc_id"].combine_chunks().take(pa.array(row))
            yield pa.RecordBatch.from_arrays([ids, pa.array((lo + shift).astype(np.int32)), pa.array((hi + shift).astype(np.int32))], ["doc_id", "lo", "hi"])

    return bodies.repartition("seed").sortWithinPartitions("seed").mapInArrow(run, "doc_id bigint, lo int, hi int")


def _hashed_matches(bodies: DataFrame, min_bytes: int, path: str) -> DataFrame:
    """The same by hashes, for anchors with very many different surroundings.

    Windows are taken in stretches, cut at fixed distances from the anchor.  A
    stretch that occurs again is settled as a whole; of each kind of stretch, one
    goes on to be compared window by window where its place has several kinds.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in blocks(batches, "body"):
            data, offsets = byte_units(b["body"])
            if not len(data):
                continue
            lead = b["lead"].to_numpy()
            n = np.diff(offsets) - min_bytes + 1  # windows of each body
            row = np.repeat(np.arange(len(n)), n)
            step = np.arange(len(row)) - np.repeat(np.cumsum(n) - n, n)
            place = (step - lead[row]) // STRETCH
            new = np.flatnonzero(np.append(True, (np.diff(row) != 0) | (np.diff(place) != 0)))
            last = np.append(new[1:], len(row)) - 1
            hashes, at = SpanHashes(data), offsets[row] + step
            whole = hashes.of(at[new], at[last] + min_bytes) + mix((step[new] - lead[row[new]]).astype(np.uint64))
            yield pa.RecordBatch.from_arrays(
                [b["seed"].take(pa.array(row[new])), pa.array(place[new]), pa.array(whole.view(np.int64)), b["doc_id"].take(pa.array(row[new])),
                 pa.array((b["first"].to_numpy()[row[new]] + step[new]).astype(np.int32)),
                 pa.ListArray.from_arrays(pa.array(np.append(new, len(row)).astype(np.int32)), pa.array(hashes.of(at, at + min_bytes).view(np.int64)))],
                ["seed", "place", "whole", "doc_id", "start", "windows"])

    stretches = stored(bodies.mapInArrow(
        run, "seed bigint, place bigint, whole bigint, doc_id bigint, start int, windows array<bigint>"), f"{path}/stretches")
    key = ["seed", "place", "whole"]
    kinds = stored(stretches.groupBy(key).agg(F.count("*").alias("copies"), F.min(F.struct("doc_id", "start", "windows")).alias("one")), f"{path}/kinds")
    whole = stretches.join(kinds.where("copies > 1").select(key), key).select(
        "doc_id", F.col("start").alias("lo"), (F.col("start") + F.size("windows") - 1 + min_bytes).alias("hi"))

    several = kinds.groupBy("seed", "place").agg(F.count("*").alias("n")).where("n > 1").select("seed", "place")
    windows = kinds.join(several, ["seed", "place"]).select(
        "seed", "one.doc_id", "one.start", F.posexplode("one.windows").alias("step", "window"))
    again = windows.groupBy("seed", "window").agg(F.count("*").alias("n")).where("n > 1").select("seed", "window")
    single = windows.join(again, ["seed", "window"]).select(
        "doc_id", (F.col("start") + F.col("step")).alias("lo"), (F.col("start") + F.col("step") + min_bytes).alias("hi"))
    return whole.union(single)


def repeated_bytes(docs: DataFrame, min_bytes: int = MIN_BYTES) -> DataFrame:
    """``doc_id, lo, hi``: byte spans that also stand anywhere else; their union is
    all repeats of ``min_bytes`` bytes or more.

    Only suffixes at sampled anchors are sorted (one in about 70), since every
    repeat of ``min_bytes`` bytes holds an anchor at the same place in both texts.
    Suffixes with an equal anchor go to one task with the bytes around them, where
    they are sorted; what neighbours in that order share, and what stands equal
    before the anchor, gives the repeats.  Runs with equal surroundings are one
    row there.  Anchors with very many different surroundings, such as the edges
    of a passage that a third of all documents quote, don't go to one task: they
    are compared by hash.
    """
    folder = job_folder(docs.sparkSession, "suffixes")
    runs = repeated_runs(docs, byte_units, min_bytes, max(1, min(ANCHOR_BYTES, min_bytes // 3)), f"{folder}/runs")
    kinds = run_kinds(runs, f"{folder}/contexts")
    whole = runs.join(kinds.where("copies > 1").select("seed", "context"), ["seed", "context"]).select(
        "doc_id", F.col("first").alias("lo"), (F.col("first") + F.col("more") + min_bytes).alias("hi"))
    bodies = stored(_bodies(with_texts(docs, kinds.where("kinds > 1")), min_bytes), f"{folder}/bodies")
    return stored(whole.union(_sorted_matches(bodies.where(F.col("kinds") <= SORTED_UP_TO), min_bytes))
                  .union(_hashed_matches(bodies.where(F.col("kinds") > SORTED_UP_TO), min_bytes, folder)), f"{folder}/spans")


def cut_repeated_bytes(docs: DataFrame, min_bytes: int = MIN_BYTES) -> DataFrame:
    """``doc_id, kept, n_bytes, n_removed, n_spans`` for every row of ``docs``.

    A byte goes if it lies in ``min_bytes`` bytes of its document's UTF-8 text that
    also start anywhere else, in another document or in the same one, overlaps
    included; all copies go, judged on the input.  ``kept`` is binary, as a cut can
    part a character; ``n_spans`` counts the maximal stretches cut.  A null text is
    empty; shorter texts stay whole; rows that repeat a doc_id count as different
    documents with equal texts; other columns are ignored; no rows give no rows.
    """
    ship_package(docs.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in blocks(batches, "text"):
            data, offsets = byte_units(b["text"])
            gone = covered(b, offsets)
            rises = gone.copy()
            rises[1:] &= ~gone[:-1]
            edge = np.unique(offsets[offsets < len(data)])
            rises[edge] = gone[edge]
            removed, spans = (np.append(0, np.cumsum(x))[offsets] for x in (gone, rises))
            ends = offsets - removed
            kept = pa.Array.from_buffers(pa.large_binary(), b.num_rows, [None, pa.py_buffer(ends.astype(np.int64)), pa.py_buffer(data[~gone])])
            yield pa.RecordBatch.from_arrays(
                [b["doc_id"], kept.cast(pa.binary()), *(pa.array(np.diff(x)) for x in (offsets, removed, spans))],
                ["doc_id", "kept", "n_bytes", "n_removed", "n_spans"])

    return with_spans(docs, repeated_bytes(docs, min_bytes)).mapInArrow(
        run, "doc_id bigint, kept binary, n_bytes bigint, n_removed bigint, n_spans bigint")
