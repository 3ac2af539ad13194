"""Substring deduplication by seeds: word sequences that stand earlier
in the corpus are cut from every later place."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from transitlake.llm.arrow_text import blocks, text_bytes, word_spans
from transitlake.llm.repeats import covered, picked_windows, repeated_runs, run_kinds, with_spans, with_texts, word_units
from transitlake.session import job_folder, ship_package

MIN_WORDS = 20
SEED_WORDS = 5


def later_repeats(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """``doc_id, lo, hi``: word spans that also stand earlier.  They overlap, and
    their union is the maximal repeats of ``min_words`` words or more.

    Seeds are winnowed: of each ``min_words`` words the five-word sequence with the
    least hash.  Documents meet on equal seeds.  Where all windows around a seed are
    equal, one comparison of their hash settles them.  Where they differ, each
    window of ``min_words`` words is compared with its own equals by hash, and the
    union of equal windows is the whole match.  So a passage that very many documents share is neither paired
    nor gathered in one place.
    """
    spark = docs.sparkSession
    folder = job_folder(spark, "substrings")
    runs = repeated_runs(docs, word_units, min_words, SEED_WORDS, f"{folder}/runs")
    kinds = run_kinds(runs, f"{folder}/contexts")
    here = F.struct("doc_id", "first")
    whole = runs.join(kinds.where("copies > 1").select("seed", "context", "one"), ["seed", "context"]).where(
        here != F.struct("one.doc_id", "one.first")).select("doc_id", F.col("first").alias("lo"), (F.col("first") + F.col("more") + min_words).alias("hi"))

    picked_windows(with_texts(docs, kinds.where("kinds > 1")), word_units, min_words).write.parquet(f"{folder}/windows")
    windows = spark.read.parquet(f"{folder}/windows")
    first = windows.groupBy("seed", "window").agg(F.count("*").alias("n"), F.min(F.struct("doc_id", "start")).alias("one")).where("n > 1")
    partly = windows.join(first, ["seed", "window"]).where(F.struct("doc_id", "start") != F.col("one")).select(
        "doc_id", F.col("start").alias("lo"), (F.col("start") + min_words).alias("hi"))
    return whole.union(partly)


def cut_repeated_passages(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """``doc_id, kept, n_words, n_removed`` for every row of ``docs``.

    A word goes if it lies in ``min_words`` consecutive words of its document that
    also start earlier: in a smaller doc_id, or before in the same document.
    Repeats are judged on the input, not on what is left.  Words are parted by
    ASCII white space and compared as they are; ``kept`` joins the others by one
    space.  A null text has no words; shorter texts stay whole; rows that repeat
    a doc_id are one document and don't remove each other; other columns are
    ignored; no rows give no rows.
    """
    ship_package(docs.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in blocks(batches, "text"):
            texts = [t.as_buffer().to_pybytes().split() if t.is_valid else [] for t in b["text"].cast(pa.binary())]
            offsets = np.append(0, np.cumsum(np.fromiter(map(len, texts), np.int64, len(texts))))
            gone = covered(b, offsets)
            keep = (~gone).tolist()
            removed = np.append(0, np.cumsum(gone))[offsets]
            kept = [b" ".join(compress(w, keep[at : at + len(w)])).decode() for w, at in zip(texts, offsets.tolist())]
            yield pa.RecordBatch.from_arrays(
                [b["doc_id"], pa.array(kept, pa.string()), pa.array(np.diff(offsets)), pa.array(np.diff(removed))],
                ["doc_id", "kept", "n_words", "n_removed"])

    return with_spans(docs, later_repeats(docs, min_words)).mapInArrow(
        run, "doc_id bigint, kept string, n_words bigint, n_removed bigint")


def without_repeated_passages(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """``docs`` with the words that ``cut_repeated_passages`` removes cut out of
    ``text``, and ``n_removed``, their number.

    A passage goes with the white space behind it, at the end of a text with that
    before it; all else stays as it was, line breaks too.  Rows without a doc_id
    have no place in the order of documents: they stay whole and remove nothing.
    """
    ship_package(docs.sparkSession)
    spans = later_repeats(docs.where("doc_id is not null"), min_words).groupBy("doc_id").agg(F.collect_list(F.struct("lo", "hi")).alias("spans"))
    names = docs.columns

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in blocks(batches, "text"):
            data, offsets = text_bytes(b["text"])
            starts, ends, row = word_spans(data, offsets)
            words = np.searchsorted(row, np.arange(b.num_rows + 1))
            gone = covered(b, words)
            removed = np.diff(np.append(0, np.cumsum(gone))[words])
            texts = b["text"].to_pylist()
            for i in np.flatnonzero(removed).tolist():
                lo, hi = words[i], words[i + 1]
                keep = np.flatnonzero(~gone[lo:hi]) + lo
                # A kept word brings the white space up to the next word, the first word of a text also what stands before it.
                to = np.append(starts[lo + 1 : hi], offsets[i + 1])[keep - lo]
                if len(keep) and keep[-1] < hi - 1:
                    to[-1] = ends[keep[-1]]
                texts[i] = b"".join(data[x:y].tobytes() for x, y in zip(starts[keep].tolist(), to.tolist())).decode()
                if len(keep) and keep[0] == lo:
                    texts[i] = data[offsets[i] : starts[lo]].tobytes().decode() + texts[i]
            columns = [pa.array(texts, b["text"].type) if n == "text" else b[n] for n in names]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(removed)], [*names, "n_removed"])

    schema = StructType([*docs.schema.fields, StructField("n_removed", LongType())])
    return docs.join(spans, "doc_id", "left").select(*names, "spans").mapInArrow(run, schema)
