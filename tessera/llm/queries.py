"""The corpus operators over the tables of a folder, each as (spark, folder) -> DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.ball_tree_search import top_inner_products
from tessera.llm.bbit_minhash import near_duplicates
from tessera.llm.best_fit_packing import pack_documents
from tessera.llm.byte_cnn_language import identify_languages
from tessera.llm.histogram_shards import equal_shards, text_size
from tessera.llm.merge_dropout import encode_with_dropout
from tessera.llm.merkle_manifest import manifest
from tessera.llm.nn_descent import near_duplicate_vectors
from tessera.llm.packed_ids import packed_id_matrix
from tessera.llm.secret_scan import secret_report
from tessera.llm.token_ids import default_tokenizer
from tessera.llm.token_links import token_links
from tessera.llm.vectors import finite
from tessera.llm.warc_archive import archive_pages


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def nearest_by_inner_product(spark: SparkSession, root: str) -> DataFrame:
    """The five best partners of every fiftieth embedding, in whole 1/256 steps."""
    whole = F.transform(finite(F.col("embedding")), lambda x: F.floor(256 * x))
    vectors = _table(spark, root, "embeddings").select("vec_id", whole.alias("vector"))
    found = top_inner_products(vectors, F.col("vec_id") % 50 == 0, 5)
    return found.withColumn("score", F.col("score").cast("long"))


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Documents that share 85% of their three-word shingles."""
    return near_duplicates(_table(spark, root, "documents"), shingle_words=3, percent=85)


def page_archives(spark: SparkSession, root: str) -> DataFrame:
    """All pages written to WARC archives and read back."""
    return archive_pages(_table(spark, root, "pages"))


def near_duplicate_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """Embeddings with a cosine of 0.95 or more."""
    return near_duplicate_vectors(_table(spark, root, "embeddings").select("vec_id", F.col("embedding").alias("vector")), 0.95)


def varied_segmentations(spark: SparkSession, root: str) -> DataFrame:
    """All documents encoded with a tenth of the merges dropped."""
    return encode_with_dropout(_table(spark, root, "documents"), default_tokenizer("piece_bpe_32k.model"), dropout=0.1)


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """All documents placed in sequences of 2048 tokens."""
    return pack_documents(_table(spark, root, "documents"), default_tokenizer("word_bpe_49k.json"), 2048)


def training_matrix(spark: SparkSession, root: str) -> DataFrame:
    """All documents as packed rows of 2048 token ids."""
    return packed_id_matrix(_table(spark, root, "documents"), default_tokenizer("word_bpe_49k.json"), 2048)


def document_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Secrets in all documents."""
    return secret_report(_table(spark, root, "documents"))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Predicted language of all documents."""
    return identify_languages(_table(spark, root, "documents"))


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """All documents dealt to 16 shards of equal size, with a checksum of the text that arrived there."""
    placed = equal_shards(_table(spark, root, "documents").select("doc_id", "text"), 16)
    checksum = F.when(F.col("text").isNotNull(), F.crc32("text")).otherwise(0)
    return placed.select(
        F.col("doc_id").cast("long"), text_size().alias("size"), checksum.cast("long").alias("text_crc32"),
        F.lit("bytes").alias("law"), "shard", F.col("slot").cast("long"), F.lit(None).cast("int").alias("grown_shard"),
    )


def document_manifest(spark: SparkSession, root: str) -> DataFrame:
    """A manifest of all documents by language, checked against a copy in which the texts of a third are in lower case."""
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    changed = F.crc32(F.col("doc_id").cast("string")) % 3 == 0
    text = F.when(changed, F.translate("text", upper, upper.lower())).otherwise(F.col("text"))
    return manifest(_table(spark, root, "documents"), ["doc_id", "source", "lang", "n_chars", "text"], "lang", {"text": text})


def matched_tokens(spark: SparkSession, root: str) -> DataFrame:
    """How a byte-level and a SentencePiece vocabulary match in all documents."""
    return token_links(_table(spark, root, "documents"), default_tokenizer("byte_bpe_50k.json"), default_tokenizer("piece_bpe_32k.model"))
