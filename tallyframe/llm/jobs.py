"""Ready-made runs of the operators over a folder of tables, with their usual settings.

Each job takes the session and the folder that holds `documents.parquet`, `embeddings.parquet`,
`pages.parquet` and `labels.parquet`, works on every row, and returns one row for each result.
Vocabulary files come from the folder named by the environment variable TOKENIZER_DIR.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.llm import (
    byte_pairs,
    extraction,
    languages,
    near_duplicates,
    neighbours,
    packing,
    quality,
    secret_scan,
    token_files,
    toxicity,
    vector_duplicates,
    whitening,
)


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _vocabulary(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def token_file_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as token files and list where each lies: doc_id, start, n_tokens and the
    checksum of its ids as read back."""
    manifest = token_files.write_token_files(
        _table(spark, data_dir, "documents"), _vocabulary("word_bpe_49k.json"), end_id=2
    )
    return token_files.read_token_files(manifest).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into sequences of 2048 tokens and list the place of each piece."""
    packed = packing.pack_documents(
        _table(spark, data_dir, "documents"), _vocabulary("byte_bpe_50k.json"), end_id=1, capacity=2048
    )
    return packed.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def byte_pair_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode all documents with the multilingual ranks and list digests of both ways."""
    ranks = _vocabulary("byte_bpe_multi_50k.tiktoken")
    encoded = byte_pairs.encode_documents(_table(spark, data_dir, "documents"), ranks)
    return byte_pairs.decode_documents(encoded, ranks).select(
        "doc_id",
        "n_tokens",
        F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all documents by quality with a model learnt from the labelled ones."""
    return quality.quality_report(_table(spark, data_dir, "documents"), _table(spark, data_dir, "labels"))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all documents for toxicity with a grammar extended from the labelled ones."""
    return toxicity.toxicity_report(_table(spark, data_dir, "documents"), _table(spark, data_dir, "labels"))


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """List passwords, keys and random strings in all documents."""
    return secret_scan.secrets_report(_table(spark, data_dir, "documents"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of all pages."""
    return extraction.extract_text(_table(spark, data_dir, "pages"))


def document_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group all documents with their copies and near copies."""
    return near_duplicates.near_duplicate_groups(_table(spark, data_dir, "documents")).drop("digest")


def vector_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group all vectors of equal label whose cosine is 0.93 or more."""
    return vector_duplicates.near_duplicate_vectors(_table(spark, data_dir, "embeddings"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest vectors by inner product of every twentieth vector."""
    vectors = _table(spark, data_dir, "embeddings")
    return neighbours.nearest_by_product(vectors, vectors.where("vec_id % 20 = 0"), k=20)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the language of all documents with a model learnt from those that name theirs."""
    return languages.language_report(_table(spark, data_dir, "documents"))


def whitened_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The four leading whitened components of all vectors."""
    return whitening.whitened_components(_table(spark, data_dir, "embeddings"), k=4)
