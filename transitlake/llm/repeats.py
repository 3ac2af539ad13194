"""Exact repeats over all documents, found from sampled anchors.

A *unit* is a byte or a word, a *window* a fixed number of consecutive units of
one document.  The anchor of a window is its short unit sequence with the least
hash, so equal windows have equal anchors wherever they stand, and neighbouring
windows mostly share theirs: a *run* is a stretch of windows with one anchor.
Shuffling one small row per run instead of one per window, and only runs whose
anchor occurs again, finds every repeat at a fraction of the rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from transitlake.llm.arrow_text import SpanHashes, blocks, mix, text_bytes, word_spans
from transitlake.session import ship_package, stored

Units = Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]
"""The units of all texts of a column end to end, and where each text begins."""

_PLACE = np.uint64(30)  # bits for a place in a block; a text holds less than 2^30 units

RUN = "seed bigint, context bigint, doc_id bigint, first int, more int, lead int"
PICKS = "array<struct<seed:bigint,first:int,more:int,lead:int,kinds:bigint>>"


def byte_units(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    return text_bytes(column)


def word_units(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Words as 64-bit hashes."""
    data, offsets = text_bytes(column)
    starts, ends, row = word_spans(data, offsets)
    return SpanHashes(data).of(starts, ends), np.searchsorted(row, np.arange(len(offsets)))


def least_in_windows(x: np.ndarray, width: int) -> np.ndarray:
    """The minimum of every ``width`` neighbours."""
    n, span = len(x) - width + 1, 1
    while 2 * span <= width:
        x = np.minimum(x[:-span], x[span:])
        span *= 2
    return np.minimum(x[:n], x[width - span : width - span + n])


def find_runs(values: np.ndarray, offsets: np.ndarray, size: int, anchor: int) -> dict[str, np.ndarray]:
    """All runs of windows of ``size`` units, with anchors of ``anchor`` units."""
    hashes = SpanHashes(values)
    n = max(0, len(values) - size + 1)
    end = np.repeat(offsets[1:], np.diff(offsets))[:n]
    window = np.flatnonzero(np.arange(n) + size <= end)
    if not len(window):
        return {k: np.zeros(0, np.int64) for k in ("row", "seed", "context", "first", "more", "lead")}
    grams = hashes.windows(anchor)
    place = least_in_windows((grams >> _PLACE << _PLACE) | np.arange(len(grams), dtype=np.uint64), size - anchor + 1)
    place = (place & np.uint64((1 << 30) - 1)).astype(np.int64)[window]
    new = np.ones(len(window), bool)
    new[1:] = (np.diff(place) != 0) | (np.diff(window) != 1)
    at = np.flatnonzero(new)
    first, last, place = window[at], window[np.append(at[1:], len(window)) - 1], place[at]
    row = np.searchsorted(offsets, first, "right") - 1
    context = hashes.of(first, last + size) ^ mix((place - first).astype(np.uint64))
    return {"row": row, "seed": grams[place].view(np.int64), "context": context.view(np.int64),
            "first": first - offsets[row], "more": last - first, "lead": place - first}


def all_runs(docs: DataFrame, units: Units, size: int, anchor: int) -> DataFrame:
    """The runs of every document."""
    ship_package(docs.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in blocks(batches, "text"):
            r = find_runs(*units(b["text"]), size, anchor)
            yield pa.RecordBatch.from_arrays(
                [pa.array(r["seed"]), pa.array(r["context"]), b["doc_id"].take(pa.array(r["row"]))]
                + [pa.array(r[k].astype(np.int32)) for k in ("first", "more", "lead")],
                ["seed", "context", "doc_id", "first", "more", "lead"])

    return docs.select("doc_id", "text").mapInArrow(run, RUN)


def repeated_runs(docs: DataFrame, units: Units, size: int, anchor: int, path: str) -> DataFrame:
    """Runs whose anchor occurs more than once, kept at ``path``."""
    runs = all_runs(docs, units, size, anchor)
    again = runs.groupBy("seed").agg(F.count("*").alias("n")).where("n > 1").select("seed")
    return stored(runs.join(again, "seed"), path)


def run_kinds(runs: DataFrame, path: str) -> DataFrame:
    """Runs with equal contexts as one row: ``copies``, the first of them as
    ``one``, and how many different contexts the anchor has (``kinds``).  Kept at
    ``path``, so that the join reads plain rows, which Spark can split where very
    many have one anchor."""
    same = stored(runs.groupBy("seed", "context").agg(
        F.count("*").alias("copies"), F.min(F.struct("doc_id", "first", "more", "lead")).alias("one")), path)
    return same.join(same.groupBy("seed").agg(F.count("*").alias("kinds")), "seed")


def with_texts(docs: DataFrame, kinds: DataFrame) -> DataFrame:
    """``doc_id, text, picks``: documents with the runs picked from them."""
    picks = kinds.groupBy(F.col("one.doc_id").alias("doc_id")).agg(
        F.collect_list(F.struct("seed", "one.first", "one.more", "one.lead", "kinds")).cast(PICKS).alias("picks"))
    return docs.select("doc_id", "text").join(picks, "doc_id")


def picked(batch: pa.RecordBatch, offsets: np.ndarray) -> dict[str, np.ndarray]:
    """The picks of a block as columns, with ``row`` and ``at``, the first unit's
    place in the block."""
    picks = batch["picks"]
    rows = np.repeat(np.arange(batch.num_rows), picks.value_lengths().to_numpy(zero_copy_only=False))
    flat = picks.flatten()
    out = {f.name: flat.field(i).to_numpy(zero_copy_only=False).astype(np.int64) for i, f in enumerate(flat.type)}
    return out | {"row": rows, "at": offsets[rows] + out["first"]}


def picked_windows(texts: DataFrame, units: Units, size: int) -> DataFrame:
    """``seed, window, doc_id, start``: every window of the picked runs by
    its hash.  Anchor and hash together tell different windows apart."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in blocks(batches, "text", 1 << 19):
            values, offsets = units(b["text"])
            p = picked(b, offsets)
            of = np.repeat(np.arange(len(p["at"])), p["more"] + 1)
            step = np.arange(len(of)) - np.repeat(np.cumsum(p["more"] + 1) - p["more"] - 1, p["more"] + 1)
            at = p["at"][of] + step
            yield pa.RecordBatch.from_arrays(
                [pa.array(p["seed"][of]), pa.array(SpanHashes(values).of(at, at + size).view(np.int64)),
                 b["doc_id"].take(pa.array(p["row"][of])), pa.array((p["first"][of] + step).astype(np.int32))],
                ["seed", "window", "doc_id", "start"])

    return texts.mapInArrow(run, "seed bigint, window bigint, doc_id bigint, start int")


def with_spans(docs: DataFrame, spans: DataFrame) -> DataFrame:
    """``doc_id, text, spans`` for every document; ``spans`` has ``doc_id, lo, hi``."""
    found = spans.groupBy("doc_id").agg(F.collect_list(F.struct("lo", "hi")).alias("spans"))
    return docs.select("doc_id", "text").join(found, "doc_id", "left")


def covered(batch: pa.RecordBatch, offsets: np.ndarray) -> np.ndarray:
    """Which units of a block lie in one of their document's spans."""
    spans = batch["spans"]
    sizes = np.nan_to_num(spans.value_lengths().to_numpy(zero_copy_only=False)).astype(np.int64)
    base = np.repeat(offsets[:-1], sizes)
    flat = spans.flatten()
    depth = np.zeros(int(offsets[-1]) + 1, np.int64)
    for name, by in (("lo", 1), ("hi", -1)):
        np.add.at(depth, base + flat.field(name).to_numpy(zero_copy_only=False), by)
    return np.cumsum(depth)[:-1] > 0
