"""From raw documents to tokenised training text, in stages that each write a table.

Every stage is a function of ``(spark, docs, root)``. All but the last return the columns of ``docs``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roomlens.llm import minhash, mixing, pieces, quality, suffixes
from roomlens.session import new_run_dir


def good_documents(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that pass the quality rules."""
    return quality.keep_good(docs)


def one_of_each(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each group of near-duplicates, the one with the smallest doc_id."""
    kept = minhash.near_duplicates(docs).where("kept").select(F.col("doc_id").alias("kept_id"))
    return docs.join(kept, F.col("doc_id").eqNullSafe(F.col("kept_id")), "left_semi")


def without_repeats(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents without the long passages that earlier ones have; those of which nothing is left go."""
    cut = suffixes.drop_repeated_passages(docs)
    left = cut.where("n_removed < n_words").select("doc.*")
    return left.withColumn("n_chars", F.length("text").cast("long"))


def mixed_sources(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents as often as their source's share of the mix asks for."""
    return mixing.apply_mix(docs)


def tokenised(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The SentencePiece tokens of each document."""
    return pieces.encode(docs).select("doc.doc_id", "doc.source", "pieces.*")


STAGES = [
    ("quality rules", good_documents),
    ("near-duplicates", one_of_each),
    ("repeated passages", without_repeats),
    ("source mix", mixed_sources),
    ("tokens", tokenised),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages over the documents in folder ``root``; returns the last one's table."""
    docs, place = spark.read.parquet(f"{root}/documents.parquet"), new_run_dir(spark, "corpus")
    for k, (_, stage) in enumerate(STAGES):
        stage(spark, docs, root).write.parquet(f"{place}/{k}")
        docs = spark.read.parquet(f"{place}/{k}")
    return docs
