"""SimHash near-duplicates: documents whose 64-bit fingerprints differ in two
bits at most, found through an inverted index of fingerprint bytes."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from transitlake.llm.arrow_text import LOWER
from transitlake.operators.components import connected_components
from transitlake.session import job_folder, ship_package

MAX_BITS = 2
MIN_BYTES = 8 - MAX_BITS
"""So many of the eight bytes are equal, at their positions, in any linked pair."""

PAIR_LISTS_UP_TO = 64
"""Lists of the index up to this length are paired; longer ones take the exact linear way."""


def fingerprint(text: bytes, shingle_words: int = 3) -> int:
    """A bit is set if it is set in over half of the XXH64 hashes (seed 42) of
    the lower-cased text's word shingles; 0 without words."""
    words = text.translate(LOWER).split()
    if not words:
        return 0
    shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle_words)))) if len(words) >= shingle_words else [b" ".join(words)]
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(42)), np.dtype("<u8"))
    ones = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 4096):
        ones += np.unpackbits(hashes[at : at + 4096].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """``doc_id, fp``: the fingerprint of every whole text as a signed 64-bit
    integer; a null text has no words."""
    ship_package(docs.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            fps = [fingerprint(t.as_buffer().to_pybytes() if t.is_valid else b"", shingle_words) for t in b["text"]]
            yield pa.RecordBatch.from_arrays([b["doc_id"], pa.array(np.array(fps, np.uint64).view(np.int64))], ["doc_id", "fp"])

    return docs.select("doc_id", F.col("text").cast("binary").alias("text")).mapInArrow(run, "doc_id bigint, fp bigint")


def _signed(x: int) -> int:
    return x - (1 << 64) if x >> 63 else x


def _equal_bytes(a: str, b: str) -> Column:
    x = F.col(a).bitwiseXOR(F.col(b))
    return sum((F.when(x.bitwiseAND(F.lit(_signed(0xFF << 8 * i))) == 0, 1).otherwise(0) for i in range(8)), F.lit(0))


def fingerprint_links(classes: DataFrame) -> DataFrame:
    """``a, b``: links between the ``id`` of distinct fingerprints ``fp`` that
    join all that differ in two bits at most.

    Two differing bits spoil two of eight bytes, so at least six positional bytes
    are equal.  A posting list per byte would hold a 256th of all fingerprints;
    six equal bytes always leave two of the four byte pairs whole, so a list holds
    the fingerprints that agree in two byte pairs.  Within a list the shared
    positional bytes of each pair are tallied, pairs that reach six are verified.

    A long list (very many near copies) isn't paired.  There, every fingerprint
    is posted under itself and under its neighbours one free bit away: two
    fingerprints at distance two or less meet in one such place, and at most 33
    can meet in any.  This costs time in proportion to the list and finds the
    same components.
    """
    keep = [(0xFFFF << 16 * i) | (0xFFFF << 16 * j) for i, j in combinations(range(4), 2)]
    index = classes.select("id", "fp", F.posexplode(F.array(*[
        F.col("fp").bitwiseAND(F.lit(_signed(m))) for m in keep])).alias("part", "bytes"))
    lists = index.groupBy("part", "bytes").agg(F.count("*").alias("size")).where("size > 1")
    posted = index.join(lists, ["part", "bytes"])

    short = posted.where(F.col("size") <= PAIR_LISTS_UP_TO)
    other = short.select("part", "bytes", F.col("id").alias("id2"), F.col("fp").alias("fp2"))
    pairs = (short.join(other, ["part", "bytes"]).where("fp < fp2")
             .where(_equal_bytes("fp", "fp2") >= MIN_BYTES)
             .where(F.bit_count(F.col("fp").bitwiseXOR(F.col("fp2"))) <= MAX_BITS))

    free = F.element_at(F.array(*[F.array(*[F.lit(_signed(1 << i)) for i in range(64) if not m >> i & 1] + [F.lit(0)]) for m in keep]),
                        F.col("part") + 1)
    places = (posted.where(F.col("size") > PAIR_LISTS_UP_TO)
              .select("id", "fp", F.explode(free).alias("bit")).select("id", F.col("fp").bitwiseXOR(F.col("bit")).alias("place")))
    met = places.groupBy("place").agg(F.min("id").alias("a"), F.collect_set("id").alias("ids")).where(F.size("ids") > 1)
    return pairs.select(F.col("id").alias("a"), F.col("id2").alias("b")).union(met.select("a", F.explode("ids").alias("b")))


def simhash_groups(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """``doc_id, fingerprint, component_id`` for every row of ``docs``.

    ``fingerprint`` has 16 lowercase hex digits; ``component_id`` is the smallest
    doc_id reachable over links between fingerprints, the document's own included.
    Equal fingerprints are one node, so copies cost nothing.  Documents without
    words (null, empty, blank) have fingerprint zero and link like any other;
    repeated rows all stay; other columns are ignored; no rows give no rows.
    """
    spark = docs.sparkSession
    path = job_folder(spark, "simhash")
    fingerprints(docs, shingle_words).write.parquet(path)
    marked = spark.read.parquet(path)
    classes = marked.groupBy("fp").agg(F.min("doc_id").alias("id"))
    components = connected_components(fingerprint_links(classes))
    named = classes.join(components.withColumnRenamed("node", "id"), "id", "left").select(
        "fp", F.coalesce("component", "id").alias("component_id"))
    return marked.join(named, "fp").select(
        "doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")
