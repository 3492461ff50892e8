"""The corpus operators applied to whole stored tables, each as ``(spark, data_dir) -> DataFrame``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playframe.llm import alignment, decontamination, packing, perspectives, pseudonyms, quality, repeats, resampling, simhash, token_files, vectors, warc, windows

SIMHASH_WORDS = 3
SIMHASH_BITS = 3
SEQUENCE_LENGTH = 1024
KEY_SETTING = "spark.playframe.pseudonymKeyFile"


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def tokenizer_file(name: str) -> str:
    """A tokenizer file of the folder that the environment variable ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def pseudonym_key(spark: SparkSession) -> DataFrame:
    """The secret behind the pseudonyms: one line in the text file that the session's settings name, else drawn anew."""
    path = spark.conf.get(KEY_SETTING, None)
    return spark.read.text(path) if path else pseudonyms.random_key(spark)


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that contain a passage of the benchmark, and which."""
    return decontamination.find_leaks(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of each document stands in the packed training sequences."""
    return packing.pack(table(spark, data_dir, "documents"), tokenizer_file("byte_bpe_50k.json"), SEQUENCE_LENGTH, special_names=True).drop("ids")


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of each document."""
    return simhash.simhash_groups(table(spark, data_dir, "documents"), SIMHASH_WORDS, SIMHASH_BITS)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Learned quality score of each document."""
    return quality.score_quality(table(spark, data_dir, "documents"), table(spark, data_dir, "labels"))


def dialogue_perspectives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each dialogue rendered for each of its participants."""
    return perspectives.perspectives(table(spark, data_dir, "conversations"))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each page as it comes back from the WARC archives it was written to."""
    return warc.archive_round_trip(table(spark, data_dir, "pages"))


def near_duplicate_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and near-duplicate group of each embedding."""
    return vectors.near_vectors(table(spark, data_dir, "embeddings"))


def pseudonymous_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's text with personal data replaced by pseudonyms."""
    return pseudonyms.pseudonymized(table(spark, data_dir, "documents").select("doc_id", "text"), pseudonym_key(spark))


def stored_token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's ids as they come back from the binary token files."""
    return token_files.round_trip(table(spark, data_dir, "documents"), tokenizer_file("word_bpe_49k.json"), end_id=2, special_names=True)


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document when strings of 400 bytes that occur twice are removed."""
    rest = repeats.remove_repeats(table(spark, data_dir, "documents"), length=400)
    removed = F.aggregate("removed", F.lit(0).cast("long"), lambda n, s: n + s["high"] - s["low"])
    return rest.select(
        "doc_id", "n_bytes", removed.alias("n_removed"), F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256")
    )


def aligned_tokenizers(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the tokens of two tokenizers correspond in each document, and how usual that is in the corpus."""
    return alignment.align_tokenizers(table(spark, data_dir, "documents"), tokenizer_file("byte_bpe_50k.json"), tokenizer_file("piece_bpe_32k.model"))


def documents_like_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """A quarter of the documents, drawn by their likeness to the benchmark, in exact order."""
    return resampling.importance_draw(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark")).drop("n_words")


def documents_without_earlier_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document when passages of 13 words or more that an earlier one holds are removed."""
    rest = windows.without_earlier_passages(table(spark, data_dir, "documents"), length=13)
    removed = F.aggregate("removed", F.lit(0).cast("long"), lambda n, s: n + s["high"] - s["low"])
    return rest.select("doc_id", "n_words", removed.alias("n_removed"), F.sha2("kept", 256).alias("kept_sha256"))
