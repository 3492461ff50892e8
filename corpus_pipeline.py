"""From raw documents to packed training sequences, stage by stage.

Each stage takes the session, the documents its predecessor kept and the folder with the
other tables.  What it returns is written to the shared folder and read again, so a stopped
run loses one stage at most, and each stage works on a fixed set of rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from playframe.llm import decontamination, packing, pseudonyms, quality, queries, simhash
from playframe.llm.storage import persisted


def reject_poor_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    return quality.accepted(docs, queries.table(spark, sf_dir, "labels"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each near-duplicate group."""
    return simhash.first_of_each_group(docs, queries.SIMHASH_WORDS, queries.SIMHASH_BITS)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without passages of the benchmark."""
    return decontamination.without_leaks(docs, queries.table(spark, sf_dir, "benchmark"))


def replace_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The same documents with pseudonyms in place of personal data."""
    return pseudonyms.pseudonymized(docs, queries.pseudonym_key(spark))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pieces of the documents, with their ids, in sequences of fixed length."""
    return packing.pack(docs, queries.tokenizer_file("byte_bpe_50k.json"), queries.SEQUENCE_LENGTH, special_names=True)


STAGES = [
    ("quality classifier", reject_poor_documents),
    ("SimHash near-dedup", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("PII pseudonyms", replace_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the stored documents; returns the packed pieces."""
    docs = queries.table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = persisted(stage(spark, docs, sf_dir), "pipeline")
    return docs
