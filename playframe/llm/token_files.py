"""Token ids in binary files whose documents can be read one by one.

Every document's ids are compressed on their own with a zstandard dictionary that all
files share, so short documents stay small and any of them opens without its neighbours.

A file holds the compressed documents, then an index and a trailer, all little-endian:
an ``int64`` array each of document ids, first ids (counted within the file), numbers of
ids and byte offsets, and a byte array that is 1 where the document has an id; the trailer
has the number of documents, the index's offset, the dictionary's XXH64 and ``MAGIC``.
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from playframe.llm.packing import encoded_documents
from playframe.llm.storage import new_file, open_store, persisted
from playframe.llm.tokens import ID_BYTES, text_slices, word_encoder
from playframe.session import run_dir

MAGIC = b"TOKIDZ01"
TRAILER = "<QQQ8s"
TRAILER_BYTES = struct.calcsize(TRAILER)
SAMPLE_DOCUMENTS = 1000
SAMPLE_CHARS = 4096
DICTIONARY_BYTES = 65536
MANIFEST = "part int, path string, documents long, tokens long"


def train_dictionary(samples: list[bytes]) -> bytes:
    """A shared dictionary from serialized id arrays; empty if there are too few to train one."""
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples).as_bytes()
    except zstandard.ZstdError:
        return b""


def _dictionary(data: bytes) -> zstandard.ZstdCompressionDict | None:
    return zstandard.ZstdCompressionDict(data) if data else None


class TokenFile:
    """One file opened for reading; ``dictionary`` must be the one it was written with."""

    def __init__(self, path: str, dictionary: bytes):
        store, name = open_store(path)
        self._file = store.open_input_file(name)
        size = self._file.size()
        n, index, digest, magic = struct.unpack(TRAILER, self._file.read_at(TRAILER_BYTES, size - TRAILER_BYTES))
        if magic != MAGIC:
            raise ValueError(f"{path} is not a token file")
        if digest != xxhash.xxh64_intdigest(dictionary):
            raise ValueError(f"{path} was written with another dictionary")
        data = self._file.read_at(33 * n, index)
        self.doc_ids, self.starts, self.lengths, self.offsets = (np.frombuffer(data, "<i8", n, 8 * n * k) for k in range(4))
        self.has_id = np.frombuffer(data, np.uint8, n, 32 * n)
        self._ends = np.append(self.offsets[1:], index)
        self._open = zstandard.ZstdDecompressor(dict_data=_dictionary(dictionary))

    def __len__(self) -> int:
        return len(self.doc_ids)

    def ids(self, k: int) -> bytes:
        """Ids of the file's document number ``k``, as little-endian unsigned 32-bit integers."""
        return self._open.decompress(self._file.read_at(int(self._ends[k] - self.offsets[k]), int(self.offsets[k])), max_output_size=4 * int(self.lengths[k]))

    def find(self, doc_id: int) -> list[bytes]:
        """Ids of each document with this id, found through the index alone."""
        return [self.ids(int(k)) for k in np.flatnonzero((self.doc_ids == doc_id) & (self.has_id == 1))]


def _sample(texts: DataFrame, tokenizer: str, end_id: int, special_names: bool) -> list[bytes]:
    """Ids of ``SAMPLE_CHARS`` characters from anywhere in up to ``SAMPLE_DOCUMENTS`` documents, both drawn by the hash of their ids."""
    drawn = texts.select("doc_id").where("doc_id is not null").distinct().orderBy(F.xxhash64("doc_id")).limit(SAMPLE_DOCUMENTS)
    first = 1 + F.pmod(F.xxhash64("doc_id", F.lit("place")), F.greatest(F.length("text") - SAMPLE_CHARS, F.lit(0)) + 1).cast("int")
    cuts = texts.select("doc_id", F.substring("text", first, F.lit(SAMPLE_CHARS)).alias("text")).join(F.broadcast(drawn), "doc_id")
    one_each = cuts.groupBy("doc_id").agg(F.min("text").alias("text"))
    return [bytes(r["ids"]) for r in encoded_documents(one_each, tokenizer, end_id, special_names).orderBy("doc_id").collect()]


def write_token_files(docs: DataFrame, tokenizer: str, end_id: int, folder: str, special_names: bool = False) -> DataFrame:
    """Write all documents to ``folder`` in ascending ``doc_id`` order; returns the list of files.

    The list has each file's number of documents and ids, and the ids before it.  It is
    kept in the table ``manifest`` of the folder, beside the ``dictionary`` file; readers open only
    files on the list.  Null texts are empty and have just the end id, documents without an id
    come first, repeated documents are all written, and other columns are not read.
    With ``special_names``, names of special tokens in a text give those tokens.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    dictionary = train_dictionary(_sample(texts, tokenizer, end_id, special_names))
    store, path = open_store(folder)
    store.create_dir(path, recursive=True)
    with store.open_output_stream(f"{path}/dictionary") as out:
        out.write(dictionary)
    shared = spark.sparkContext.broadcast(dictionary)

    end = end_id.to_bytes(ID_BYTES, "little")

    def compress(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(tokenizer, special_names)
        pack = zstandard.ZstdCompressor(level=3, dict_data=_dictionary(shared.value), write_checksum=False)
        for batch in batches:
            for rows in text_slices(batch, 1):
                ids = [x + end for x in encoder.encode(rows.column(1).to_pylist())]
                yield pa.RecordBatch.from_arrays(
                    [rows.column(0), pa.array([len(x) // ID_BYTES for x in ids], pa.int64()), pa.array([pack.compress(x) for x in ids], pa.binary())],
                    names=["doc_id", "n_tokens", "packed"],
                )

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, lengths, sizes, valid = [], [], [], []
        with new_file(folder, ".tokens") as (name, out):
            for batch in batches:
                doc_ids, tokens, packed = (c.to_pylist() for c in batch.columns)
                ids += [d or 0 for d in doc_ids]
                valid += [d is not None for d in doc_ids]
                lengths += tokens
                sizes += map(len, packed)
                out.write(b"".join(packed))
            n = np.array(lengths, "<i8")
            offsets = np.cumsum(np.array([0, *sizes], "<i8"))
            for column in (np.array(ids, "<i8"), np.cumsum(n) - n, n, offsets[:-1]):
                out.write(column.astype("<i8").tobytes())
            out.write(np.array(valid, np.uint8).tobytes())
            out.write(struct.pack(TRAILER, len(ids), int(offsets[-1]), xxhash.xxh64_intdigest(shared.value), MAGIC))
        if ids:
            row = (TaskContext.get().partitionId(), name, len(ids), int(n.sum()))
            yield pa.RecordBatch.from_arrays([pa.array([x], t) for x, t in zip(row, (pa.int32(), pa.string(), pa.int64(), pa.int64()))], names=["part", "path", "documents", "tokens"])

    # Stored first, as finding the ranges reads the ids of all documents once more.
    packed = persisted(texts.mapInArrow(compress, "doc_id long, n_tokens long, packed binary"), "token_files")
    ordered = packed.repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    files = persisted(ordered.mapInArrow(write, MANIFEST), "token_files")
    # One row per file, so this window is small however many documents there are.
    so_far = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    files.select("*", F.coalesce(F.sum("tokens").over(so_far), F.lit(0)).alias("tokens_before")).write.parquet(f"{folder}/manifest")
    return spark.read.parquet(f"{folder}/manifest")


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """``doc_id, start, n_tokens, ids`` of every document in the files, ``start`` counting all ids before it."""
    store, path = open_store(folder)
    with store.open_input_stream(f"{path}/dictionary") as f:
        shared = spark.sparkContext.broadcast(f.read())
    files = spark.read.parquet(f"{folder}/manifest").select("path", "tokens_before")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, before in zip(*(c.to_pylist() for c in batch.columns)):
                file = TokenFile(name, shared.value)
                for low in range(0, len(file), 256):
                    own = slice(low, min(len(file), low + 256))
                    ids = [file.ids(k) for k in range(own.start, own.stop)]
                    doc_ids = pa.array(file.doc_ids[own], mask=file.has_id[own] == 0)
                    yield pa.RecordBatch.from_arrays(
                        [doc_ids, pa.array(file.starts[own] + before), pa.array(file.lengths[own]), pa.array(ids, pa.binary())],
                        names=["doc_id", "start", "n_tokens", "ids"],
                    )

    tasks = max(1, files.count())
    return files.repartition(tasks).mapInArrow(read, "doc_id long, start long, n_tokens long, ids binary")


def round_trip(docs: DataFrame, tokenizer: str, end_id: int, special_names: bool = False) -> DataFrame:
    """Write ``docs`` to token files in a new shared folder and describe each document as read back."""
    spark = docs.sparkSession
    folder = run_dir(spark, "tokens")
    write_token_files(docs, tokenizer, end_id, folder, special_names)

    @F.pandas_udf("long")
    def checksum(ids: pd.Series) -> pd.Series:
        return ids.map(zlib.crc32).astype("int64")

    return read_token_files(spark, folder).select("doc_id", "start", "n_tokens", checksum("ids").alias("ids_crc32"))
