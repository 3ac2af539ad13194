"""Ranked search: the documents that share the weightiest terms with each query.

Terms have owners, those of rare terms first.  Queries pass from owner to owner and
carry a sparse table of document scores; each owner adds what its terms contribute.
Documents are dealt into blocks, so a term that most documents hold never makes a
large group.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from transitlake.llm.arrow_text import LOWER, SpanHashes, blocks, text_bytes, word_spans
from transitlake.session import job_folder, ship_package

OWNED_SHARES = (0.02, 0.2, 1.0)
"""An owner has the terms that at most this share of the documents hold, and that
no owner before it has."""

BLOCK_DOCS = 4096
BUNDLE_ITEMS = 20_000
"""Queries that go through the owners together; every bundle reads all postings."""

SLOTS = 1 << 20
"""Terms are told apart by 64-bit hashes, and owned by so many slots of their hashes.
This bounds what each task must know of them, however many terms there are."""

NO_ID = -(1 << 63)

_BYTES = np.arange(256)
_INSIDE = (_BYTES >= 128) | np.isin(_BYTES, [*range(48, 58), *range(65, 91), *range(97, 123)])
_FOLD = np.where(_INSIDE, np.frombuffer(LOWER, np.uint8), 32).astype(np.uint8)


def terms(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The hash and row of every term: runs of letters, digits and characters beyond
    ASCII, A-Z lower-cased."""
    data, offsets = text_bytes(column)
    data = _FOLD[data]
    starts, ends, rows = word_spans(data, offsets)
    return SpanHashes(data).of(starts, ends).view(np.int64), rows


def slot(hashes: np.ndarray) -> np.ndarray:
    return hashes & (SLOTS - 1)


def _lists(cuts: np.ndarray, values: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(cuts.astype(np.int32)), pa.array(values))


def query_terms(items: DataFrame) -> DataFrame:
    """``item_id, term``, each once; rows that share an ``item_id`` are one query."""

    def run(batches):
        for b in blocks(batches, "text"):
            found, rows = terms(b["text"])
            yield pa.RecordBatch.from_arrays([b["item_id"].take(pa.array(rows)), pa.array(found)], ["item_id", "term"])

    return items.select("item_id", "text").mapInArrow(run, "item_id bigint, term bigint").distinct()


def index_documents(docs: DataFrame, wanted: np.ndarray) -> DataFrame:
    """``doc_id, n, terms, counts``: the number of terms of every document, and how
    often it has each term in the slots ``wanted`` (packed bits)."""

    def run(batches):
        want = np.unpackbits(wanted).astype(bool)
        for b in blocks(batches, "text"):
            found, rows = terms(b["text"])
            n = np.bincount(rows, minlength=b.num_rows)
            use = want[slot(found)]
            kinds, kind = np.unique(found[use], return_inverse=True)
            pairs, counts = np.unique(rows[use] * len(kinds) + kind, return_counts=True)
            cuts = np.searchsorted(pairs, np.arange(b.num_rows + 1) * len(kinds))
            held = kinds[pairs % len(kinds)] if len(kinds) else np.zeros(0, np.int64)
            yield pa.RecordBatch.from_arrays([b["doc_id"], pa.array(n), _lists(cuts, held), _lists(cuts, counts)], ["doc_id", "n", "terms", "counts"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id bigint, n bigint, terms array<bigint>, counts array<bigint>")


def owned_postings(index: DataFrame, owners: np.ndarray, owner: int) -> DataFrame:
    """The index with one owner's terms only; every document stays."""

    def run(batches):
        for b in batches:
            held, counts = pc.list_flatten(b["terms"]).to_numpy(), pc.list_flatten(b["counts"]).to_numpy()
            mine = owners[slot(held)] == owner
            ends = np.append(0, np.cumsum(pc.list_value_length(b["terms"]).to_numpy()))
            cuts = np.append(0, np.cumsum(mine))[ends]
            arrays = {"terms": _lists(cuts, held[mine]), "counts": _lists(cuts, counts[mine])}
            yield pa.RecordBatch.from_arrays([arrays.get(c, b[c]) for c in b.schema.names], b.schema.names)

    return index.mapInArrow(run, index.schema)


def rank_documents(docs: DataFrame, items: DataFrame, top: int = 10) -> DataFrame:
    """``item_id, rank, doc_id, score``: the ``top`` documents (``doc_id, text``) of each
    query (``item_id, text``) with a score above 0, all if there are fewer.

    With N documents that have a term, L terms in all and df documents that hold the
    term, a term weighs ``floor(1000 * ln((2N + 2) / (2 df + 1)))``.  A document
    of n terms that has it tf times gets that weight times
    ``10**9 tf div (1000 tf + 8 m)``, where ``m = 10 + 90 n N div L``.  All sums are
    exact.  Equal scores are ranked by ``doc_id``, a missing one first.

    Null and empty texts have no terms; queries without a known term get no rows.
    Repeated documents all take part; repeated queries are one.  Other columns are
    ignored.

    A query drops documents that can no longer reach its ``top`` best, even if they
    had all terms still to come; this never changes a result.
    """
    spark = docs.sparkSession
    ship_package(spark)
    folder = job_folder(spark, "search")
    query_terms(items).write.parquet(f"{folder}/queries")
    queries = spark.read.parquet(f"{folder}/queries")
    wanted = np.zeros(SLOTS, bool)
    wanted[[r[0] for r in queries.select(F.col("term").bitwiseAND(SLOTS - 1)).distinct().collect()]] = True  # at most SLOTS

    index_documents(docs, np.packbits(wanted)).select(
        F.coalesce("doc_id", F.lit(NO_ID)).alias("doc_id"), "n", "terms", "counts", F.monotonically_increasing_id().alias("row")).write.parquet(f"{folder}/index")
    index = spark.read.parquet(f"{folder}/index")
    with_terms, length, rows = index.agg(F.count_if(F.col("n") > 0), F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    index.select(F.explode("terms").alias("term")).groupBy("term").agg(F.count("*").alias("df")).write.parquet(f"{folder}/terms")
    held = spark.read.parquet(f"{folder}/terms")
    owners = np.zeros(SLOTS, np.uint8)
    for r in held.groupBy(F.col("term").bitwiseAND(SLOTS - 1).alias("slot")).agg(F.max("df").alias("df")).collect():  # at most SLOTS
        owners[r["slot"]] = next(i for i, share in enumerate(OWNED_SHARES) if r["df"] <= share * with_terms)

    weight = F.floor(1000 * F.log((2.0 * with_terms + 2) / (2 * F.col("df") + 1)))
    known = queries.join(held, "term").withColumn("weight", weight).groupBy("item_id").agg(F.collect_list(F.struct("term", "weight")).alias("t"))
    bundles = -(-queries.select("item_id").distinct().count() // BUNDLE_ITEMS) or 1
    n_blocks = -(-rows // BLOCK_DOCS) or 1
    carried = "bundle bigint, block bigint, item_id bigint, terms array<bigint>, weights array<bigint>, docs array<bigint>, scores array<bigint>"
    # The stated set of queries against all documents, block by block.
    passing = known.select(
        F.pmod(F.xxhash64("item_id"), F.lit(bundles)).alias("bundle"), F.expr(f"explode(sequence(0L, {n_blocks - 1}L))").alias("block"),
        "item_id", "t.term", "t.weight", F.expr("cast(array() as array<bigint>)").alias("docs"), F.expr("cast(array() as array<bigint>)").alias("scores"),
    ).toDF("bundle", "block", "item_id", "terms", "weights", "docs", "scores")
    block = F.pmod(F.xxhash64("row"), F.lit(n_blocks))
    for owner in range(len(OWNED_SHARES)):
        postings = owned_postings(index, owners, owner).withColumns(
            {"block": block, "bundle": F.expr(f"explode(sequence(0L, {bundles - 1}L))")})
        add = _adder(owners, owner, with_terms, length, top)
        passing = passing.groupBy("bundle", "block").cogroup(postings.groupBy("bundle", "block")).applyInArrow(add, carried)
    # The last owner leaves ids of documents, at most ``top`` of each block.
    best = passing.select("item_id", F.explode(F.arrays_zip("docs", "scores")).alias("d")).select("item_id", "d.*")
    rank = F.row_number().over(Window.partitionBy("item_id").orderBy(F.desc("scores"), "docs"))
    return best.withColumn("rank", rank).where(F.col("rank") <= top).select(
        "item_id", "rank", F.nullif("docs", F.lit(NO_ID)).alias("doc_id"), F.col("scores").alias("score"))


def _adder(owners: np.ndarray, owner: int, with_terms: int, length: int, top: int):
    """What an owner does with the queries that reach one of its blocks."""

    def add(queries: pa.Table, postings: pa.Table) -> pa.Table:
        if not queries.num_rows or not postings.num_rows:
            return queries.slice(0, 0)
        # Every owner sees the same documents of a block, so their places are fixed.
        postings = postings.sort_by([("doc_id", "ascending"), ("row", "ascending")]).combine_chunks()
        size = postings.num_rows
        doc = np.repeat(np.arange(size), pc.list_value_length(postings["terms"]).to_numpy())
        term, tf = pc.list_flatten(postings["terms"]).to_numpy(), pc.list_flatten(postings["counts"]).to_numpy()
        m = 10 + 90 * postings["n"].to_numpy() * with_terms // max(length, 1)
        share = 10**9 * tf // (1000 * tf + 8 * m[doc])
        order = np.argsort(term, kind="stable")
        term, doc, share = term[order], doc[order], share[order]
        docs, scores = [], []
        for q in queries.select(["terms", "weights", "docs", "scores"]).to_batches():
            lists = [[np.asarray(x.values) for x in q[c]] for c in ("terms", "weights", "docs", "scores")]
            for wanted, weight, seen, so_far in zip(*lists):
                total = np.zeros(size, np.int64)
                total[seen.astype(np.int64)] = so_far
                stage = owners[slot(wanted)]
                mine = stage == owner
                first = np.searchsorted(term, wanted[mine], "left")
                n = np.searchsorted(term, wanted[mine], "right") - first
                at = np.repeat(first - np.cumsum(n) + n, n) + np.arange(n.sum())
                np.add.at(total, doc[at], np.repeat(weight[mine], n) * share[at])
                to_come = 10**6 * int(weight[stage > owner].sum())
                least = np.partition(total, size - top)[size - top] if size > top else 0
                kept = np.flatnonzero((total > 0) & (total + to_come >= least))
                if owner == len(OWNED_SHARES) - 1:
                    kept = kept[np.lexsort((kept, -total[kept]))][:top]
                docs.append(kept), scores.append(total[kept])
        if owner == len(OWNED_SHARES) - 1:
            ids = postings["doc_id"].to_numpy()
            docs = [ids[x] for x in docs]
        kind = pa.list_(pa.int64())
        return pa.table([*(queries[c] for c in ("bundle", "block", "item_id", "terms", "weights")), pa.array(docs, kind), pa.array(scores, kind)],
                        names=["bundle", "block", "item_id", "terms", "weights", "docs", "scores"])

    return add
