"""Scores documents by a recurrent language model that is trained on the corpus,
beside a unigram baseline."""

from __future__ import annotations

import pickle
import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from transitlake.llm import gru
from transitlake.llm.arrow_text import LOWER, blocks, mix
from transitlake.session import job_folder, ship_package

HEAD_WORDS = 4096
"""Words the network tells apart; all others share classes by their last two bytes."""

TAILS = 16
KNOWN_WORDS = 120_000
"""The most frequent tokens, whose counts every task holds.  The counts of all
others are joined, so this bound changes the cost, never a result."""

KNOWN_BYTES = 64
WINDOW = 64
"""Training texts are cut into stretches of so many tokens; the last may be shorter."""

SCORED_BYTES = 2 << 20
"""Texts are scored in blocks of this size: the network takes a step for all texts of a block at once."""

WINDOWS_PER_REPLICA = 20_000
PASSES = 2


def _tokens(column: pa.Array) -> list[list[bytes]]:
    """Lower-cased words of each text and the end, an empty word."""
    return [[*t.as_buffer().to_pybytes().translate(LOWER).split(), b""] if t.is_valid else [b""] for t in column.cast(pa.binary())]


def token_counts(docs: DataFrame) -> DataFrame:
    """``token, c`` over all whole texts; the end of a text is the empty token."""
    ship_package(docs.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter = Counter()
        take = lambda: pa.RecordBatch.from_arrays([pa.array(list(counts), pa.binary()), pa.array(list(counts.values()), pa.int64())], ["token", "n"])
        for b in blocks(batches, "text"):
            for words in _tokens(b["text"]):
                counts.update(words)
            if len(counts) > 500_000:
                yield take()
                counts.clear()
        if counts:
            yield take()

    return docs.select("text").mapInArrow(run, "token binary, n bigint").groupBy("token").agg(F.sum("n").alias("c"))


class Lexicon:
    """The most frequent tokens: number and count of each, by falling frequency."""

    def __init__(self, rows: list[tuple[bytes, int]], tail_sizes: np.ndarray):
        end = [r for r in rows if r[0] == b""] or [(b"", 0)]
        rows = end + [r for r in rows if r[0] != b""]
        self.number = {t: i for i, (t, _) in enumerate(rows)}
        self.counts = np.array([c for _, c in rows], np.int64)
        self.vocabulary = gru.Vocabulary(min(HEAD_WORDS, len(rows)), TAILS)
        head = self.vocabulary.words
        tail = [head + zlib.crc32(t[-2:]) % TAILS for t, _ in rows[head:]]
        self.token = np.append(np.arange(head), np.array(tail, np.int64))
        self.tail_sizes = tail_sizes  # of each tail class: all counts plus one a word, and one for new words

    def numbers(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Place of each word among the known ones, else -1, and its network token."""
        known = np.fromiter((self.number.get(w, -1) for w in words), np.int64, len(words))
        token = self.token[known]
        rare = np.flatnonzero(known < 0)
        token[rare] = self.vocabulary.words + np.fromiter((zlib.crc32(words[i][-2:]) % TAILS for i in rare.tolist()), np.int64, len(rare))
        return known, token


def build_lexicon(counts: DataFrame) -> Lexicon:
    """About KNOWN_WORDS tokens come to the driver at most, none longer than
    KNOWN_BYTES: those above a frequency that few enough reach.  The frequencies are
    told apart in steps of 2 %, so their list is short at any size."""
    short = counts.where(F.length("token") <= KNOWN_BYTES).withColumn("level", F.floor(F.log2("c") * 35))
    sizes = short.groupBy("level").agg(F.count("*").alias("n")).orderBy(F.desc("level")).collect()
    total, least = 0, None
    for r in sizes:
        total += r["n"]
        if total > KNOWN_WORDS:
            break
        least = r["level"]
    frequent = F.lit(False) if least is None else F.col("level") >= least
    known = short.where(frequent | (F.length("token") == 0)).select("token", "c").collect()
    known = sorted(((bytes(r["token"]), r["c"]) for r in known), key=lambda r: (-r[1], r[0]))
    head = {t for t, _ in sorted(known, key=lambda r: r[0] != b"")[:HEAD_WORDS]}
    sizes = counts.groupBy((F.crc32(F.substring("token", -2, 2)) % TAILS).alias("tail")).agg(
        F.sum(F.col("c") + 1).alias("n")).collect()
    total = np.ones(TAILS)
    for r in sizes:
        total[r["tail"]] += r["n"]
    for t, c in known:
        if t in head:
            total[zlib.crc32(t[-2:]) % TAILS] -= c + 1
    return Lexicon(known, np.maximum(total, 1))


def training_windows(docs: DataFrame, lexicon: Lexicon) -> DataFrame:
    """``draw, tokens``: every text as consecutive windows that cover all its tokens.

    ``tokens`` holds the token before the window, then up to WINDOW tokens, as
    16-bit numbers padded with -1.  ``draw`` spreads the windows of a text too.
    """
    shared = docs.sparkSession.sparkContext.broadcast(lexicon)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in blocks(batches, "text"):
            words = _tokens(b["text"])
            sizes = np.fromiter(map(len, words), np.int64, len(words))
            token = shared.value.numbers([w for x in words for w in x])[1]
            count = -(-sizes // WINDOW)
            text = np.repeat(np.arange(len(words)), count)
            place = np.arange(len(text)) - np.repeat(np.cumsum(count) - count, count)
            # Each text ends with token 0, which is also what stands before the next.
            at = (np.cumsum(sizes) - sizes)[text] + place * WINDOW
            size = np.minimum(sizes[text] - place * WINDOW, WINDOW)
            step = np.arange(WINDOW + 1)
            rows = np.append(0, token)[np.minimum(at[:, None] + step, len(token))]
            rows = np.where(step <= size[:, None], rows, -1).astype(np.int16)
            draw = mix(b["draw"].to_numpy().view(np.uint64)[text] + place.astype(np.uint64)).view(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(draw), pa.array([r.tobytes() for r in rows], pa.binary())], ["draw", "tokens"])

    return docs.select("text", F.xxhash64("doc_id").alias("draw")).mapInArrow(run, "draw bigint, tokens binary")


def train_model(docs: DataFrame, lexicon: Lexicon, folder: str) -> dict[str, np.ndarray]:
    """Trains replicas on disjoint parts of the corpus and averages them, for a few
    passes.  Every token takes part in each pass; a replica's share has a fixed
    size, so more data mean more replicas, not longer tasks."""
    spark = docs.sparkSession
    v = lexicon.vocabulary
    training_windows(docs, lexicon).write.parquet(f"{folder}/windows")
    rows = spark.read.parquet(f"{folder}/windows")
    replicas = -(-rows.count() // WINDOWS_PER_REPLICA)
    counts = np.append(lexicon.counts[: v.words], lexicon.tail_sizes)
    model = gru.initial(v, counts)
    for step in range(PASSES if replicas else 0):
        sent = spark.sparkContext.broadcast(pickle.dumps(model))

        def fit(part: pd.DataFrame) -> pd.DataFrame:
            part = part.sort_values(["draw", "tokens"])
            texts = np.frombuffer(b"".join(part["tokens"]), np.int16).reshape(len(part), -1)
            texts = texts[np.random.default_rng(step).permutation(len(texts))]
            done = gru.train(pickle.loads(sent.value), v, texts)
            return pd.DataFrame({"replica": [part["replica"].iloc[0]], "rows": [len(texts)], "model": [pickle.dumps(done)]})

        def average(part: pd.DataFrame) -> pd.DataFrame:
            weights, total = part["rows"].to_numpy(), None
            for blob, w in zip(part["model"], weights / weights.sum()):
                p = pickle.loads(blob)
                total = {k: x * np.float32(w) + (0 if total is None else total[k]) for k, x in p.items()}
            return pd.DataFrame({"replica": [part["replica"].iloc[0]], "rows": [weights.sum()], "model": [pickle.dumps(total)]})

        kind = "replica bigint, rows bigint, model binary"
        # 40503 spreads the keys anew in every pass, so that replicas see other mixtures.
        shard = F.pmod(F.xxhash64("draw", F.lit(40503 + step)), F.lit(replicas)).alias("replica")
        trained, left = rows.select("draw", "tokens", shard).groupBy("replica").applyInPandas(fit, kind), replicas
        while left > 1:  # in a tree, 32 models at a time
            left = -(-left // 32)
            trained = trained.withColumn("replica", F.expr("replica div 32")).groupBy("replica").applyInPandas(average, kind)
        model = pickle.loads(trained.first()["model"])
    return model


def score_documents(docs: DataFrame, training: DataFrame) -> DataFrame:
    """``doc_id, n_tokens, n_known, train_tokens, base_score, score`` for every row
    of ``docs``, learned from ``training`` (both ``doc_id, text``).

    Tokens are words parted by ASCII white space, A-Z lower-cased, then one end.
    ``score`` is the log10 probability of the whole text by the network: the class
    of each token from all tokens before it, then the word within its class, by the
    network for frequent words and by its share of the class's counts for others.
    ``base_score`` is that of an add-one unigram model, ``n_known`` counts tokens
    that training holds, ``train_tokens`` all training tokens.  A null text is
    empty: its end alone is scored.  Without training rows every token is new.
    Repeated rows all stay; other columns are ignored.
    """
    spark = docs.sparkSession
    folder = job_folder(spark, "language-model")
    token_counts(training).write.parquet(f"{folder}/counts")
    counts = spark.read.parquet(f"{folder}/counts")
    total, distinct = counts.agg(F.coalesce(F.sum("c"), F.lit(0)), F.count("*")).first()
    lexicon = build_lexicon(counts)
    model = spark.sparkContext.broadcast(train_model(training, lexicon, folder))
    shared = spark.sparkContext.broadcast(lexicon)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lex = shared.value
        logs, v = np.append(np.log10(lex.counts + 1.0), 0.0), lex.vocabulary
        for b in blocks(batches, "text", SCORED_BYTES):
            words = _tokens(b["text"])
            sizes = np.fromiter(map(len, words), np.int64, len(words))
            row = np.repeat(np.arange(len(words)), sizes)
            flat = [w for x in words for w in x]
            known, token = lex.numbers(flat)
            by_row = lambda x: np.bincount(row, x, len(words))
            tail = token >= v.words
            within = np.where(tail, logs[known] - np.log10(lex.tail_sizes[np.maximum(token - v.words, 0)]), 0)
            rare = np.flatnonzero(known < 0)
            cuts = np.searchsorted(row[rare], np.arange(len(words) + 1))
            yield pa.RecordBatch.from_arrays(
                [b["doc_id"], pa.array(sizes), pa.array(by_row((known >= 0) & (lex.counts[known] > 0)).astype(np.int64)), pa.array(by_row(logs[known])),
                 pa.array(gru.log_likelihood(model.value, v, token, sizes) + by_row(within)),
                 pa.ListArray.from_arrays(pa.array(cuts.astype(np.int32)), pa.array([flat[i] for i in rare], pa.binary()))],
                ["doc_id", "n_tokens", "n_known", "base", "score", "rare"])

    docs.select("doc_id", "text").mapInArrow(
        run, "doc_id bigint, n_tokens bigint, n_known bigint, base double, score double, rare array<binary>").withColumn(
        "row", F.monotonically_increasing_id()).write.parquet(f"{folder}/scores")
    scores = spark.read.parquet(f"{folder}/scores")
    rare = scores.select("row", F.explode("rare").alias("token")).groupBy("row", "token").agg(F.count("*").alias("n"))
    found = rare.join(counts, "token").groupBy("row").agg(
        F.sum("n").alias("more"), F.sum(F.col("n") * F.log10(F.col("c") + 1)).alias("gain"))
    gain = F.coalesce("gain", F.lit(0.0))
    return scores.drop("rare").join(found, "row", "left").select(
        "doc_id", "n_tokens", (F.col("n_known") + F.coalesce("more", F.lit(0))).alias("n_known"), F.lit(total).cast("bigint").alias("train_tokens"),
        (F.col("base") + gain - F.col("n_tokens") * float(np.log10(total + distinct + 1))).alias("base_score"),
        (F.col("score") + gain).alias("score"))
