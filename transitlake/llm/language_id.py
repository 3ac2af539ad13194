"""Language identification: the nearest of several centroids per language, by
the cosine of TF-IDF vectors of letter n-grams."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from transitlake.llm.arrow_text import LOWER, blocks, text_bytes
from transitlake.session import ship_package

DIMENSIONS = 4096
ROWS_PER_LANGUAGE = 600
"""Centroids are clustered from about this many labelled texts a language, drawn
by a hash of the key.  All other statistics cover all training rows."""

CENTROIDS = 6
OUTLIERS = 0.005
"""The share of training texts of a length that may lie further from their centroids
than the bound is set by."""

SLACK = 0.75
"""A text is rejected below so much of the cosine that all but OUTLIERS reach."""

LENGTHS = 24
"""Lengths are told apart by powers of two, in n-grams."""

_FOLD = np.frombuffer(LOWER, np.uint8).astype(np.uint32)
_FOLD = np.where((np.arange(256) >= 128) | ((_FOLD >= 97) & (_FOLD <= 122)), _FOLD, 32).astype(np.uint32)


def ngram_counts(column: pa.Array) -> np.ndarray:
    """Rows x DIMENSIONS: how often each text has the hashed byte triples and
    pairs of its lower-cased words; what isn't a letter counts as a gap."""
    data, offsets = text_bytes(column)
    n = len(offsets) - 1
    # A gap at both ends of each text keeps n-grams from crossing rows.
    row = np.repeat(np.arange(n, dtype=np.int64), np.diff(offsets))
    padded = np.full(len(data) + 2 * n, 32, np.uint32)
    at = np.arange(len(data)) + 2 * row + 1
    padded[at] = _FOLD[data]
    rows = np.repeat(np.arange(n, dtype=np.int64), np.diff(offsets) + 2)
    a, b, c = padded[:-2], padded[1:-1], padded[2:]
    slot = lambda h: (h * np.uint32(2654435761)) >> np.uint32(20)
    three = slot((a << np.uint32(16)) | (b << np.uint32(8)) | c)
    use = (rows[:-2] == rows[2:]) & (b != 32)
    return np.bincount(rows[:-2][use] * DIMENSIONS + three[use], minlength=n * DIMENSIONS).reshape(n, DIMENSIONS)


def tf_idf(counts: np.ndarray, idf: np.ndarray) -> np.ndarray:
    """Unit vectors; a text without letters stays zero."""
    x = np.log1p(counts.astype(np.float32)) * idf
    length = np.sqrt(np.einsum("ij,ij->i", x, x))
    return x / np.maximum(length, 1e-12)[:, None]


def cluster(x: np.ndarray, k: int, rounds: int = 12) -> np.ndarray:
    """Unit centroids of unit vectors by cosine; starts from far-apart rows."""
    centres = [x.mean(axis=0)]
    best = x @ centres[0]
    for _ in range(min(k, len(x)) - 1):
        centres.append(x[np.argmin(best)])
        best = np.maximum(best, x @ centres[-1])
    c = np.array(centres, np.float32)
    for _ in range(rounds):
        near = np.argmax(x @ c.T, axis=1)
        c = np.array([x[near == i].sum(axis=0) if (near == i).any() else c[i] for i in range(len(c))], np.float32)
        c /= np.maximum(np.linalg.norm(c, axis=1, keepdims=True), 1e-12)
    return c


def length_class(counts: np.ndarray) -> np.ndarray:
    """The power of two of each text's number of n-grams."""
    return np.minimum(np.log2(np.maximum(counts.sum(axis=1), 1)).astype(np.int64), LENGTHS - 1)


def fit_language(texts: list[str], idf: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Centroids of one language, and the least cosine to them by length class.

    The spread is measured on the texts and on pieces of them, so that short
    lengths are known too, each against centroids without the text itself.
    """
    count = lambda part: ngram_counts(pa.array(part, pa.string()))
    x = np.concatenate([tf_idf(count(texts[i : i + 50]), idf) for i in range(0, len(texts), 50)])
    centroids = cluster(x, CENTROIDS)
    near = np.argmax(x @ centroids.T, axis=1)
    sums = np.array([x[near == i].sum(axis=0) for i in range(len(centroids))])
    found = []
    for at in range(0, len(texts), 50):
        own = np.arange(at, min(at + 50, len(texts)))
        others = sums[near[own]] - x[own]
        others /= np.maximum(np.linalg.norm(others, axis=1, keepdims=True), 1e-3)
        for size in [*(2**k for k in range(2, LENGTHS)), None]:
            use = np.array([i for i, t in enumerate(texts[at : at + 50]) if size is None or len(t) > size], np.int64)
            if not len(use):
                continue
            middle = lambda t: t if size is None else t[(len(t) - size) // 2 :][:size]
            counts = count([middle(texts[at + i]) for i in use])
            v = tf_idf(counts, idf)
            cosine = v @ centroids.T
            cosine[np.arange(len(use)), near[own[use]]] = np.einsum("ij,ij->i", v, others[use])
            found.append((length_class(counts), cosine.max(axis=1)))
    length, cosine = map(np.concatenate, zip(*found))
    least = np.zeros(LENGTHS)
    for i in range(LENGTHS):
        here = cosine[length == i]
        # A length that few texts have takes the bound of the next shorter one.
        least[i] = SLACK * np.quantile(here, OUTLIERS) if 4 * len(here) >= len(texts) else least[i - 1] if i else 0
    return centroids, least


def inverse_frequencies(texts: DataFrame) -> np.ndarray:
    """The IDF of each hashed n-gram over all texts."""
    ship_package(texts.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, seen = 0, np.zeros(DIMENSIONS, np.int64)
        for b in blocks(batches, "text"):
            seen += (ngram_counts(b["text"]) > 0).sum(axis=0)
            rows += b.num_rows
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(-1, DIMENSIONS)), pa.array(np.append(rows, seen))], ["slot", "n"])

    totals = texts.select("text").mapInArrow(run, "slot bigint, n bigint").groupBy("slot").agg(F.sum("n").alias("n")).collect()
    n = {r["slot"]: r["n"] for r in totals}  # one row a dimension
    seen = np.array([n.get(i, 0) for i in range(DIMENSIONS)])
    return (np.log((1 + n.get(-1, 0)) / (1 + seen)) + 0.1).astype(np.float32)


def fit_centroids(labelled: DataFrame, idf: np.ndarray) -> tuple[list[str], np.ndarray, np.ndarray]:
    """The language of each centroid, the centroids, and the least cosine to each by
    length class, from ``doc_id, text, lang``."""
    counts = {r["lang"]: r["n"] for r in labelled.groupBy("lang").agg(F.count("*").alias("n")).collect()}
    if not counts:
        return [], np.zeros((0, DIMENSIONS), np.float32), np.zeros((0, LENGTHS))
    share = F.create_map(*[F.lit(x) for lang, n in counts.items() for x in (lang, ROWS_PER_LANGUAGE / n)])
    draw = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) / (1 << 30)
    sample = labelled.where(draw < F.element_at(share, F.col("lang")))

    def fit(rows: pd.DataFrame) -> pd.DataFrame:
        found, least = fit_language(rows["text"].tolist(), idf)
        return pd.DataFrame({"lang": rows["lang"].iloc[0], "centroid": [c.tobytes() for c in found], "least": [least.tolist()] * len(found)})

    found = sample.select("lang", "text").groupBy("lang").applyInPandas(fit, "lang string, centroid binary, least array<double>").collect()
    found = sorted((r["lang"], bytes(r["centroid"]), r["least"]) for r in found)
    return ([x for x, _, _ in found], np.array([np.frombuffer(c, np.float32) for _, c, _ in found], np.float32).reshape(-1, DIMENSIONS),
            np.array([x for _, _, x in found]).reshape(-1, LENGTHS))


def identify_languages(docs: DataFrame, training: DataFrame) -> DataFrame:
    """``doc_id, lang_pred, score, rejected`` for every row of ``docs``.

    ``training`` (``doc_id, text, lang``) teaches the centroids; its null texts
    and languages are left out.  ``score`` is the cosine to the nearest centroid,
    0 to 1, and ``lang_pred`` that centroid's language; ties go to the first by
    name.  A text that is null or has no letter is ``und`` with score 0.
    ``rejected`` marks those and all texts that lie clearly further from that
    centroid than the language's training texts of their length.  Without training rows all texts are ``und``.  Repeated rows all
    stay, other columns are ignored.
    """
    known = training.select("doc_id", "text", "lang").where("text is not null and lang is not null")
    idf = inverse_frequencies(known)
    langs, centroids, least = fit_centroids(known, idf)
    names = pa.array([*langs, "und"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in blocks(batches, "text"):
            letters = b["letters"].to_numpy(zero_copy_only=False).astype(bool)
            best, score, far = np.full(b.num_rows, len(langs)), np.zeros(b.num_rows), ~letters
            if langs:
                counts = ngram_counts(b["text"])
                near = tf_idf(counts, idf) @ centroids.T
                far = far | (near.max(axis=1) < least[near.argmax(axis=1), length_class(counts)])
                best = np.where(letters, near.argmax(axis=1), best)
                score = np.where(letters, np.clip(near.max(axis=1), 0, 1), 0).astype(np.float64)
            yield pa.RecordBatch.from_arrays(
                [b["doc_id"], names.take(pa.array(best)), pa.array(score), pa.array(far if langs else np.ones(b.num_rows, bool))],
                ["doc_id", "lang_pred", "score", "rejected"])

    return docs.select("doc_id", "text", F.coalesce(F.rlike("text", F.lit(r"\p{L}")), F.lit(False)).alias("letters")).mapInArrow(
        run, "doc_id bigint, lang_pred string, score double, rejected boolean")
