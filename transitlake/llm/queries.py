"""Each operator applied to its whole table: functions of (spark, folder)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from transitlake.llm.decontaminate import find_leaks
from transitlake.llm.embedding_dedup import embedding_groups
from transitlake.llm.language_id import identify_languages
from transitlake.llm.lexical_search import rank_documents
from transitlake.llm.lm_scoring import score_documents
from transitlake.llm.pieces import encode_documents
from transitlake.llm.quality import score_quality
from transitlake.llm.simhash import simhash_groups
from transitlake.llm.substring_dedup import cut_repeated_passages
from transitlake.llm.suffix_dedup import cut_repeated_bytes
from transitlake.llm.url_filter import filter_urls


def _documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/documents.parquet")


def _fold(n: int):
    """A number from 0 to n-1 that splits documents into folds by their key."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % n


def piece_model() -> str:
    """The vocabulary file, in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def sampled_pieces(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Encodes every document with a sampled segmentation."""
    return encode_documents(_documents(spark, sf_dir), piece_model())


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The language of every document, learned from two of three folds."""
    docs = _documents(spark, sf_dir)
    found = identify_languages(docs, docs.where(_fold(3) != 1))
    return found.select("doc_id", (_fold(3) == 1).alias("held_out"), "lang_pred", "score", "rejected")


def url_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Judges the address of every crawled page."""
    return filter_urls(spark.read.parquet(f"{sf_dir}/pages.parquet"))


def simhash_components(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Groups all documents by near-equal fingerprints."""
    return simhash_groups(_documents(spark, sf_dir))


def model_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Scores every document by a language model of six of seven folds."""
    docs = _documents(spark, sf_dir)
    found = score_documents(docs, docs.where(_fold(7) != 2))
    return found.select("doc_id", (_fold(7) == 2).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def benchmark_leaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Finds the benchmark items that documents hold."""
    return find_leaks(_documents(spark, sf_dir), spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What is left of every document without passages of 20 words that stand earlier."""
    return cut_repeated_passages(_documents(spark, sf_dir)).select(
        "doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def repeated_strings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What is left of every document without strings of 200 bytes that occur again."""
    return cut_repeated_bytes(_documents(spark, sf_dir)).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def embedding_components(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Groups all vectors of a label by cosine."""
    return embedding_groups(spark.read.parquet(f"{sf_dir}/embeddings.parquet"))


def benchmark_search(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    return rank_documents(_documents(spark, sf_dir), spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The quality of every document, learned from the labels of three of four folds."""
    docs, labels = _documents(spark, sf_dir), spark.read.parquet(f"{sf_dir}/labels.parquet")
    known = labels.where(_fold(4) != 2).select("doc_id", F.col("quality").alias("label"))
    return score_quality(docs, known).select(
        "doc_id", (_fold(4) == 2).alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))
