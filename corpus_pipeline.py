"""Cleans a document table for language-model training, stage by stage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from transitlake.llm import substring_dedup
from transitlake.llm.decontaminate import find_leaks
from transitlake.llm.language_id import identify_languages
from transitlake.llm.pieces import encode_documents
from transitlake.llm.queries import piece_model
from transitlake.llm.simhash import simhash_groups
from transitlake.session import job_folder


def known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops texts that have no letters or resemble none of the corpus's languages."""
    return docs.join(identify_languages(docs, docs).where("rejected").select("doc_id"), "doc_id", "left_anti")


def one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps the document with the smallest doc_id of each near-duplicate group."""
    return docs.join(simhash_groups(docs).where("doc_id != component_id").select("doc_id"), "doc_id", "left_anti")


def without_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cuts passages that stand earlier in the corpus.  A document that loses all
    its words stays, with an empty text; one that loses none stays as it is."""
    # All other columns travel as one, so their names can't clash with the operator's.
    others = F.struct(*[c for c in docs.columns if c not in ("doc_id", "text")]).alias("others")
    cut = substring_dedup.without_repeated_passages(docs.select("doc_id", "text", others))
    n_chars = F.when(F.col("n_removed") > 0, F.length("text").cast("bigint")).otherwise(F.col("others.n_chars"))
    now = {"doc_id": F.col("doc_id"), "text": F.col("text"), "n_chars": n_chars}
    return cut.select([now.get(c, F.col("others")[c]).alias(c) for c in docs.columns])


def without_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that hold a benchmark item."""
    benchmark = spark.read.parquet(f"{sf_dir}/benchmark.parquet")
    return docs.join(find_leaks(docs, benchmark).select("doc_id").distinct(), "doc_id", "left_anti")


def as_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encodes the texts for training."""
    return encode_documents(docs, piece_model())


STAGES = [
    ("language_id", known_languages),
    ("simhash_dedup", one_of_each_group),
    ("substring_dedup", without_repeated_passages),
    ("decontamination", without_benchmark),
    ("piece_encoding", as_pieces),
]
"""Each takes (spark, docs, sf_dir) and works on all that the stage before it kept."""


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies the stages to ``documents``; each reads what the last one wrote."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    folder = job_folder(spark, "corpus")
    for name, stage in STAGES:
        path = f"{folder}/{name}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
