"""Labelled documents, from which the document classifiers learn."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def held_out(doc_id: str = "doc_id") -> Column:
    """The fifth of all documents whose labels are never learnt from, by a checksum of the number."""
    return F.crc32(F.col(doc_id).cast("string")) % 5 == 0


def known_labels(labels: DataFrame, label: str) -> DataFrame:
    """(doc_id, label) of all labelled documents outside the held-out fifth."""
    usable = labels.where(F.col("doc_id").isNotNull() & F.col(label).isNotNull() & ~held_out())
    return usable.select("doc_id", F.col(label).cast("int").alias("label"))


def training_texts(docs: DataFrame, labels: DataFrame, label: str, rows: int) -> DataFrame:
    """At most `rows` labelled documents (text, label) outside the held-out fifth, picked by a hash of
    their number. Rows without number, text or label take no part."""
    picked = known_labels(labels, label).orderBy(F.xxhash64("doc_id"), "doc_id", "label").limit(rows)
    return docs.where("text IS NOT NULL").select("doc_id", "text").join(F.broadcast(picked), "doc_id").select("text", "label")
