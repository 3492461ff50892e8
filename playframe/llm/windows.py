"""Remove passages that an earlier document already holds, by rolling hashes of word windows.

Documents are numbered into blocks.  Each block hashes every window of so many words (Rabin-Karp:
the hash of a window follows from prefix sums) and lists each distinct hash once, with the
first document that has it.  Spark brings equal hashes of all blocks together and tells a block
which of its windows start in an earlier document elsewhere.  Overlapping windows then merge
into maximal intervals of words to remove.

A passage that stands in every document so costs one entry a block, however many copies there are.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import chain, compress

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playframe.llm.storage import Workspace, persisted

#: The first hash tells windows apart, the second one deals them into buckets and so lengthens it as data grows.
BASES = (0x9E3779B97F4A7C15, 0xD6E8FEB86659FD93)
BLOCK_BITS = 10
BUCKET_BYTES = 1 << 24
LAST = np.iinfo(np.int64).max

RESULT = "doc_id long, n_words long, kept string, removed array<struct<low: long, high: long>>"


@lru_cache(maxsize=4)
def _powers(base: int, n: int) -> np.ndarray:
    return np.concatenate((np.ones(1, np.uint64), np.cumprod(np.full(n, base, np.uint64))))


def window_hashes(numbers: np.ndarray, length: int, base: int) -> np.ndarray:
    """Rabin-Karp hash, modulo 2^64, of each run of ``length`` numbers."""
    if len(numbers) < length:
        return np.zeros(0, np.uint64)
    size = 1 << int(len(numbers)).bit_length()
    sums = np.zeros(len(numbers) + 1, np.uint64)
    np.cumsum(numbers * _powers(base, size)[: len(numbers)], out=sums[1:])
    return (sums[length:] - sums[:-length]) * _powers(pow(base, -1, 1 << 64), size)[: len(numbers) - length + 1]


class _Block:
    """Words of some documents in ascending order of their ids, and the hashes of all windows inside a document."""

    def __init__(self, doc_ids: pa.ChunkedArray, texts: pa.ChunkedArray, length: int):
        ids = doc_ids.fill_null(LAST).to_numpy()
        self.order = np.argsort(ids, kind="stable")
        self.ids = ids[self.order]
        self.words = [(text or "").encode().split() for text in texts.take(pa.array(self.order)).to_pylist()]
        self.sizes = np.fromiter(map(len, self.words), np.int64, len(self.words))
        numbers = np.fromiter(map(xxhash.xxh3_64_intdigest, chain.from_iterable(self.words)), np.uint64, self.sizes.sum())
        owner = np.repeat(np.arange(len(self.words)), self.sizes)
        self.starts = np.flatnonzero(owner[length - 1 :] == owner[: len(owner) - length + 1]) if len(owner) >= length else np.zeros(0, np.int64)
        self.owners = self.ids[owner[self.starts]]
        self.hashes, self.second = (window_hashes(numbers, length, base)[self.starts] for base in BASES)


def _listed(block: int, found: _Block, buckets: int) -> pa.RecordBatch | None:
    """The block's distinct hashes with the first document of each, one row per bucket."""
    if not len(found.hashes):
        return None
    first = np.sort(np.unique(found.hashes, return_index=True)[1])
    bucket = (found.second[first] >> np.uint64(16)) % np.uint64(buckets)
    by_bucket = np.argsort(bucket, kind="stable")
    first, bucket = first[by_bucket], bucket[by_bucket]
    cuts = np.flatnonzero(np.diff(bucket)) + 1
    hashes, owners = (np.split(x[first], cuts) for x in (found.hashes, found.owners))
    return pa.RecordBatch.from_arrays(
        [
            pa.array(bucket[np.concatenate(([0], cuts))].astype(np.int64)),
            pa.array([block] * len(hashes), pa.int64()),
            pa.array([h.tobytes() for h in hashes], pa.binary()),
            pa.array([o.tobytes() for o in owners], pa.binary()),
        ],
        names=["bucket", "block", "hashes", "owners"],
    )


def _numbers(column: pa.ChunkedArray, kind: type) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), kind)


def _seen_earlier(entries: pa.Table) -> pa.Table:
    """For each block, its hashes that a smaller document of another block has, with that document."""
    hashes, owners = _numbers(entries["hashes"], np.uint64), _numbers(entries["owners"], np.int64)
    order = np.argsort(hashes)
    starts = np.flatnonzero(np.concatenate(([True], np.diff(hashes[order]) != 0)))
    least = np.minimum.reduceat(owners[order], starts)
    first = np.empty_like(owners)
    first[order] = np.repeat(least, np.diff(np.append(starts, len(order))))
    later, out = first < owners, []
    ends = np.cumsum([len(x) // 8 for x in entries["hashes"].to_pylist()]).tolist()
    for block, low, high in zip(entries["block"].to_pylist(), [0, *ends], ends):
        own = later[low:high]
        if own.any():
            out.append((block, hashes[low:high][own].tobytes(), first[low:high][own].tobytes()))
    columns = list(zip(*out)) if out else [[], [], []]
    return pa.table([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.binary(), pa.binary()))], names=["block", "hashes", "owners"])


def _without_seen(docs: pa.Table, seen: pa.Table, length: int) -> pa.Table:
    """The block's documents without the words of windows that start in a smaller document."""
    block = _Block(docs["doc_id"], docs["text"], length)
    own, at, which = np.unique(block.hashes, return_index=True, return_inverse=True)
    first = block.owners[at]
    hashes, owners = _numbers(seen["hashes"], np.uint64), _numbers(seen["owners"], np.int64)
    np.minimum.at(first, np.searchsorted(own, hashes), owners)
    repeated = block.starts[first[which] < block.owners]
    edges = np.zeros(block.sizes.sum() + 1, np.int64)
    np.add.at(edges, repeated, 1)
    np.add.at(edges, repeated + length, -1)
    gone = np.cumsum(edges[:-1]) > 0
    kept, removed, low = [], [], 0
    for words in block.words:
        mask = gone[low : low + len(words)]
        low += len(words)
        turns = np.flatnonzero(np.diff(np.concatenate(([0], mask.view(np.int8), [0])))).tolist()
        removed.append([{"low": a, "high": b} for a, b in zip(turns[::2], turns[1::2])])
        kept.append(b" ".join(compress(words, (~mask).tolist()) if turns else words).decode())
    spans = pa.list_(pa.struct([("low", pa.int64()), ("high", pa.int64())]))
    return pa.table(
        [docs["doc_id"].take(pa.array(block.order)), pa.array(block.sizes), pa.array(kept, pa.string()), pa.array(removed, spans)],
        names=["doc_id", "n_words", "kept", "removed"],
    )


def without_earlier_passages(docs: DataFrame, length: int = 13) -> DataFrame:
    """``doc_id, n_words, kept, removed`` for every row of ``docs``.

    Words are runs of anything but spaces and the control characters from tab to carriage
    return.  A window is ``length`` consecutive words of one document; each word in a window
    whose words also start, in this order, in a document with a smaller ``doc_id`` is removed.
    ``kept`` has the other words, joined by one space, and ``removed`` the maximal runs of removed
    words.  Windows are judged on the input, so the document with the smallest id keeps its text.

    Null and empty texts have no words.  Rows that share an id do not remove each other's words.  A
    null id counts as larger than all others.  Texts are read whole, and other columns are not read.
    """

    def hashed(batches: Iterator[pa.RecordBatch], buckets: int) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            blocks = batch.column(2).to_numpy()
            cuts = np.flatnonzero(np.diff(blocks)) + 1
            for low, high in zip([0, *cuts.tolist()], [*cuts.tolist(), len(blocks)]):
                rows = pa.Table.from_batches([batch.slice(low, high - low)])
                listed = _listed(int(blocks[low]), _Block(rows["doc_id"], rows["text"], length), buckets)
                if listed is not None:
                    yield listed

    place = F.shiftright(F.monotonically_increasing_id(), BLOCK_BITS)
    with Workspace(docs.sparkSession, "windows") as work:
        texts = work.keep(docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).withColumn("block", place))
        buckets = 1 + (texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // BUCKET_BYTES
        entries = texts.mapInArrow(lambda batches: hashed(batches, buckets), "bucket long, block long, hashes binary, owners binary")
        seen = work.keep(entries.groupBy("bucket").applyInArrow(_seen_earlier, "block long, hashes binary, owners binary"))
        rest = texts.groupBy("block").cogroup(seen.groupBy("block")).applyInArrow(lambda own, told: _without_seen(own, told, length), RESULT)
        return persisted(rest, "windows")
