"""Document quality, learned from labelled documents by attention over passages.

A document is a bag of passages and only the bag has a label.  Every passage is
encoded, gated attention weighs them, and the weighted mean is scored, so a text
with junk in one place is told by that place.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from transitlake.llm.arrow_text import LOWER, SpanHashes, blocks, text_bytes, word_spans
from transitlake.session import ship_package

PASSAGE_WORDS = 100
LABELLED_ROWS = 2000
"""The network is fitted on about so many labelled texts for each label, drawn by a
hash of the key."""

HIDDEN = 24
PASSES = 15

_BYTES = np.arange(256)
# Every ASCII character that is no letter or digit is a kind of its own.
_KIND = np.where(_BYTES < 128, _BYTES, 127)
_KIND[48:58], _KIND[65:91], _KIND[97:123], _KIND[9:14] = 48, 65, 97, 32
KINDS = 128
_COARSE = np.array([3] * KINDS)
_COARSE[[48, 65, 97, 127, 32]] = 4, 1, 0, 0, 2
PAIRS = 25
FEATURES = KINDS + PAIRS + 5


def passages(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Features of every passage of about PASSAGE_WORDS words, and where each text's
    passages begin and end; a text without words has one empty passage.

    The features tell how a passage is written, not what it says: shares of
    characters by kind and of neighbouring kinds, word lengths, and repetition."""
    data, offsets = text_bytes(column)
    rows = len(offsets) - 1
    starts, ends, row = word_spans(data, offsets)
    words = np.bincount(row, minlength=rows)
    count = np.maximum(-(-words // PASSAGE_WORDS), 1)
    cuts = np.append(0, np.cumsum(count))
    n = int(cuts[-1])
    place = np.arange(len(row)) - np.repeat(np.cumsum(words) - words, words)
    of_word = cuts[row] + place // PASSAGE_WORDS
    out = np.zeros((n, FEATURES), np.float32)

    # A byte belongs to the passage of the last word that began before it in its text.
    first = np.zeros(len(data), np.int64)
    first[starts] = np.diff(of_word, prepend=0)
    of_byte = np.maximum(np.cumsum(first), np.repeat(cuts[:-1], np.diff(offsets)))
    kind = _KIND[data]
    chars = np.bincount(of_byte * KINDS + kind, minlength=n * KINDS).reshape(n, KINDS)
    coarse = _COARSE[kind]
    near = of_byte[1:] == of_byte[:-1]
    pairs = np.bincount((of_byte[1:] * PAIRS + coarse[:-1] * 5 + coarse[1:])[near], minlength=n * PAIRS).reshape(n, PAIRS)
    size = np.maximum(chars.sum(axis=1, keepdims=True), 1)
    out[:, :KINDS], out[:, KINDS : KINDS + PAIRS] = np.sqrt(chars / size), np.sqrt(pairs / size)

    hashes = SpanHashes(np.frombuffer(LOWER, np.uint8)[data]).of(starts, ends)
    kinds, number = np.unique(hashes, return_inverse=True)
    total = np.bincount(of_word, minlength=n)
    different = np.bincount(np.unique(of_word * len(kinds) + number) // max(len(kinds), 1), minlength=n)
    again = np.bincount(of_word[1:], (number[1:] == number[:-1]) & (of_word[1:] == of_word[:-1]), n)
    long = np.bincount(of_word, ends - starts, n)
    some = np.maximum(total, 1)
    out[:, -5:] = np.stack([different / some, again / some, np.log1p(long / some), np.log1p(total), total == 0], axis=1)
    return out, cuts


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


def _forward(p: dict, x: np.ndarray, cuts: np.ndarray) -> tuple:
    """Encodings, the two gates, attention and mean of each bag, and its score."""
    h = np.tanh(np.clip((x - p["mean"]) / p["scale"], -8, 8) @ p["encode"] + p["bias"])
    t, g = np.tanh(h @ p["value"]), _sigmoid(h @ p["gate"])
    raw = (t * g) @ p["weigh"]
    bag = np.repeat(np.arange(len(cuts) - 1), np.diff(cuts))
    a = np.exp(raw - np.maximum.reduceat(raw, cuts[:-1])[bag])
    a /= np.add.reduceat(a, cuts[:-1])[bag]
    z = np.add.reduceat(a[:, None] * h, cuts[:-1])
    return h, t, g, a, z, bag, _sigmoid(z @ p["score"] + p["offset"])


def scores(p: dict, x: np.ndarray, cuts: np.ndarray) -> np.ndarray:
    """The score of each bag of passages."""
    return _forward(p, x, cuts)[-1]


def fit(bags: list[np.ndarray], labels: np.ndarray, rate: float = 0.01) -> dict:
    """Adam over shuffled batches of bags; both labels have equal weight in all."""
    rng = np.random.default_rng(5)
    every = np.concatenate(bags)
    small = lambda *shape: (rng.standard_normal(shape) / np.sqrt(shape[0])).astype(np.float32)
    p = {"mean": every.mean(axis=0), "scale": every.std(axis=0) + 0.01, "encode": small(FEATURES, HIDDEN), "bias": np.zeros(HIDDEN, np.float32),
         "value": small(HIDDEN, HIDDEN), "gate": small(HIDDEN, HIDDEN), "weigh": small(HIDDEN), "score": small(HIDDEN), "offset": np.zeros(1, np.float32)}
    learned = list(p)[2:]
    mean, square = ({k: np.zeros_like(p[k]) for k in learned} for _ in range(2))
    share = np.bincount(labels, minlength=2) / len(labels)
    steps, batch = 0, max(8, min(64, len(bags) // 16))
    for _ in range(PASSES):
        order = rng.permutation(len(bags))
        for at in range(0, len(order), batch):
            pick = order[at : at + batch]
            x = np.concatenate([bags[i] for i in pick])
            cuts = np.append(0, np.cumsum([len(bags[i]) for i in pick]))
            h, t, g, a, z, bag, found = _forward(p, x, cuts)
            d = ((found - labels[pick]) * 0.5 / np.maximum(share[labels[pick]], 1e-6) / len(pick)).astype(np.float32)
            dz = (d[:, None] * p["score"])[bag]
            da = (h * dz).sum(axis=1)
            draw = a * (da - np.add.reduceat(a * da, cuts[:-1])[bag])
            both = draw[:, None] * p["weigh"]
            dt, dg = both * g * (1 - t * t), both * t * g * (1 - g)
            dh = (a[:, None] * dz + dt @ p["value"].T + dg @ p["gate"].T) * (1 - h * h)
            grads = {"encode": np.clip((x - p["mean"]) / p["scale"], -8, 8).T @ dh, "bias": dh.sum(axis=0), "value": h.T @ dt, "gate": h.T @ dg,
                     "weigh": (t * g).T @ draw, "score": z.T @ d, "offset": d.sum(keepdims=True)}
            steps += 1
            for k in learned:
                mean[k] += 0.1 * (grads[k] - mean[k])
                square[k] += 0.001 * (grads[k] ** 2 - square[k])
                p[k] = p[k] - rate * (mean[k] / (1 - 0.9**steps) / (np.sqrt(square[k] / (1 - 0.999**steps)) + 1e-8) + 1e-3 * p[k]).astype(np.float32)
    return p


def train(docs: DataFrame, labels: DataFrame) -> dict | None:
    """The network for the texts of ``docs`` that ``labels`` (``doc_id, label``) marks, or
    nothing without both labels."""
    sizes = {r["label"]: r["n"] for r in labels.groupBy("label").agg(F.count("*").alias("n")).collect()}
    if set(sizes) != {0, 1}:
        return None
    ship_package(docs.sparkSession)
    draw = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) / (1 << 30)
    sample = labels.where(draw < F.when(F.col("label") == 0, LABELLED_ROWS / sizes[0]).otherwise(LABELLED_ROWS / sizes[1]))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in blocks(batches, "text"):
            x, cuts = passages(b["text"])
            bags = pa.array([x[i:j].tobytes() for i, j in zip(cuts, cuts[1:])], pa.binary())
            yield pa.RecordBatch.from_arrays([b["doc_id"], b["label"], bags], ["doc_id", "label", "bag"])

    def learn(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["doc_id", "label", "bag"])
        bags = [np.frombuffer(b, np.float32).reshape(-1, FEATURES) for b in rows["bag"]]
        return pd.DataFrame({"model": [pickle.dumps(fit(bags, rows["label"].to_numpy(np.int64)))]})

    # The sample is small at any size of the corpus, so texts stay where they are.
    known = docs.select("doc_id", "text").where("text is not null").join(F.broadcast(sample), "doc_id")
    bags = known.select("doc_id", F.col("label").cast("bigint"), "text").mapInArrow(encode, "doc_id bigint, label bigint, bag binary")
    found = bags.withColumn("all", F.lit(0)).groupBy("all").applyInPandas(learn, "model binary").first()
    return pickle.loads(found["model"]) if found else None


def score_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``doc_id, score`` for every row of ``docs`` (``doc_id, text``): from 0 to 1, the
    higher the likelier label 1.

    ``labels`` (``doc_id, label``) marks some of the documents, which teach the
    network.  Repeated labels count once; null keys, labels and texts are left out.
    Unless both labels occur, every score is 0.5.  A null text is scored as an empty
    one.  Repeated rows all stay, other columns are ignored.
    """
    model = train(docs, labels.select("doc_id", "label").where("label in (0, 1) and doc_id is not null").distinct())
    ship_package(docs.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in blocks(batches, "text"):
            found = np.full(b.num_rows, 0.5) if model is None else scores(model, *passages(b["text"])).astype(np.float64)
            yield pa.RecordBatch.from_arrays([b["doc_id"], pa.array(found)], ["doc_id", "score"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id bigint, score double")
