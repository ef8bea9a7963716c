"""The text operators as jobs of ``(spark, root)`` over the tables in folder ``root``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roomlens.llm import fm_index, minhash, mixing, pieces, quality, suffixes, token_counts, topk, urls, warc, wrappers
from roomlens.session import new_run_dir


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def quality_rules(spark: SparkSession, root: str) -> DataFrame:
    """Base measures and verdict of the quality rules for every document."""
    return quality.assess(_table(spark, root, "documents")).select("doc.doc_id", "measures.*", "base_failed", "kept")


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """How many words the mix takes of every document."""
    return mixing.mix(_table(spark, root, "documents")).select("doc_id", "size", "source_size", "target", "taken")


def url_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Allow or block every page by its URL."""
    return urls.judge(_table(spark, root, "pages")).select("page.page_id", "host", "path", "rule", "verdict")


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The five best partners of each vector whose id is divisible by 50, among all vectors."""
    table = _table(spark, root, "embeddings").select("vec_id", "embedding")
    return topk.search(table, table.where(F.col("vec_id") % 50 == 0))


def page_archive(spark: SparkSession, root: str) -> DataFrame:
    """Write every page to packaged web archives and list the records read back from them."""
    records = warc.archive(_table(spark, root, "pages"), new_run_dir(spark, "archive"))
    return records.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every page."""
    texts = wrappers.main_texts(_table(spark, root, "pages"))
    return texts.select("page.page_id", "page.url", "text", F.length("text").cast("long").alias("n_chars"))


def near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents that share most of their four-word shingles."""
    return minhash.near_duplicates(_table(spark, root, "documents"), n=4)


def _digest(cut: DataFrame) -> DataFrame:
    kept = F.array_join(F.array_remove(F.split(F.coalesce("doc.text", F.lit("")), quality.SPACE), ""), " ")
    return cut.select("doc.doc_id", "n_words", "n_removed", F.sha2(kept, 256).alias("kept_sha256"))


def repeated_windows(spark: SparkSession, root: str) -> DataFrame:
    """What is left of each document without 13-word runs of earlier ones."""
    return _digest(fm_index.drop_repeated_windows(_table(spark, root, "documents").select("doc_id", "text")))


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """What is left of each document without passages of 50 words and more of earlier ones."""
    return _digest(suffixes.drop_repeated_passages(_table(spark, root, "documents").select("doc_id", "text")))


def sentence_pieces(spark: SparkSession, root: str) -> DataFrame:
    """The SentencePiece tokens of every document."""
    return pieces.encode(_table(spark, root, "documents").select("doc_id", "text")).select("doc.doc_id", "pieces.*")


def token_totals(spark: SparkSession, root: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it is over 4,096 tokens."""
    return token_counts.count_tokens(_table(spark, root, "documents").select("doc_id", "text")).select("doc.doc_id", "tokens.*")
