"""Clean and pack a corpus of documents in four stages.

Each stage is a function of (spark, docs, sf_dir) that returns the documents it keeps;
the last returns their places in packed training sequences.  ``sf_dir`` is the folder
with the input tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tessera.llm.bbit_minhash import without_near_duplicates
from tessera.llm.best_fit_packing import pack_documents
from tessera.llm.byte_cnn_language import in_known_language
from tessera.llm.secret_scan import mask_secrets
from tessera.llm.shared import stored
from tessera.llm.token_ids import default_tokenizer


def language_identification(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without text in a known language."""
    return in_known_language(docs)


def near_duplicate_removal(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near copies."""
    return without_near_duplicates(docs)


def secret_masking(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets inside the texts; no document is dropped."""
    return mask_secrets(docs)


def sequence_packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise the documents and place them in sequences of 2048 tokens."""
    return pack_documents(docs, default_tokenizer("word_bpe_49k.json"))


STAGES = [
    ("language identification", language_identification),
    ("near-duplicate removal", near_duplicate_removal),
    ("secret masking", secret_masking),
    ("sequence packing", sequence_packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``, each to the stored result of the one before."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
