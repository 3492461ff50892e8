"""Pack documents into fixed-length training sequences: concatenate all ids and cut.

The first pass encodes each document and notes how many ids stand before it in its
partition.  Prefix sums over the partitions' totals then give every document its place
in one endless stream of ids, and the second pass cuts the stream into windows.  No
document is moved, and only the last sequence can be short.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playframe.llm.storage import persisted
from playframe.llm.tokens import ID_BYTES, text_slices, word_encoder

ENCODED = "doc_id long, ids binary, part int, before long"
PIECES = "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids_crc32 long, ids binary"


def encoded_documents(docs: DataFrame, tokenizer: str, end_id: int, special_names: bool = False) -> DataFrame:
    """Ids of each document with ``end_id`` after them, and the ids before it in its partition."""
    end = end_id.to_bytes(ID_BYTES, "little")

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part, before = word_encoder(tokenizer, special_names), TaskContext.get().partitionId(), 0
        for batch in batches:
            for rows in text_slices(batch, 1):
                ids = [x + end for x in encoder.encode(rows.column(1).to_pylist())]
                starts = []
                for x in ids:
                    starts.append(before)
                    before += len(x) // ID_BYTES
                yield pa.RecordBatch.from_arrays(
                    [rows.column(0), pa.array(ids, pa.binary()), pa.array([part] * len(ids), pa.int32()), pa.array(starts, pa.int64())],
                    names=["doc_id", "ids", "part", "before"],
                )

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(encode, ENCODED)


def pack(docs: DataFrame, tokenizer: str, length: int = 1024, end_id: int = 0, special_names: bool = False) -> DataFrame:
    """Pieces of documents, each inside one sequence of ``length`` ids.

    A row says which ids of a document (``start``, ``length``) stand where
    (``sequence_id``, ``offset``), with the ids themselves.  Null texts count as empty and
    still give their end id.  Rows that repeat a document are packed like any other, null
    document ids are kept, and columns other than ``doc_id`` and ``text`` are not read.  With
    ``special_names``, names of special tokens in a text give those tokens.
    """
    encoded = persisted(encoded_documents(docs, tokenizer, end_id, special_names), "packing")
    totals = encoded.groupBy("part").agg(F.sum(F.octet_length("ids") / ID_BYTES).cast("long").alias("total"))
    # One row per partition of the input, however many documents there are.
    so_far = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    bases = totals.select("part", F.coalesce(F.sum("total").over(so_far), F.lit(0)).alias("base"))
    placed = encoded.join(F.broadcast(bases), "part").select("doc_id", "ids", (F.col("base") + F.col("before")).alias("at"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [c.split()[0] for c in PIECES.split(", ")]
        types = [pa.binary() if c.endswith("binary") else pa.int64() for c in PIECES.split(", ")]
        for batch in batches:
            for low in range(0, batch.num_rows, 1024):
                rows, out = batch.slice(low, 1024), []
                for doc_id, ids, at in zip(*(c.to_pylist() for c in rows.columns)):
                    total, start = len(ids) // ID_BYTES, 0
                    while start < total:
                        offset = (at + start) % length
                        n = min(length - offset, total - start)
                        piece = ids[start * ID_BYTES : (start + n) * ID_BYTES]
                        out.append((doc_id, start, n, total, (at + start) // length, offset, zlib.crc32(piece), piece))
                        start += n
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), types)], names=names)

    return placed.mapInArrow(cut, PIECES)


def sequences(pieces: DataFrame) -> DataFrame:
    """One row per packed sequence: its ids, and its boundary records in order."""
    record = F.struct("offset", "length", "doc_id", "start", "ids")
    return (
        pieces.groupBy("sequence_id")
        .agg(F.array_sort(F.collect_list(record)).alias("pieces"))
        .select(
            "sequence_id",
            F.aggregate("pieces", F.lit(b""), lambda ids, p: F.concat(ids, p["ids"])).alias("ids"),
            F.transform("pieces", lambda p: p.dropFields("ids")).alias("boundaries"),
        )
    )
