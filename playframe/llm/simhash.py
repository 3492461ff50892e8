"""Near-duplicate documents by SimHash fingerprints that differ in few bits.

Fingerprints are compared through an inverted index on their bytes by position.  Two of
64 bits that differ in at most three share at least five of eight positional bytes.  Any
five positions hold four whose numbers xor to zero, and there are 14 such sets of four,
so fingerprints are listed under the four bytes of each set.  Those that meet in a list
have their shared bytes counted, and pairs that reach five are verified bit by bit.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playframe.llm.components import connected_components, meeting_groups, smallest_reachable
from playframe.llm.storage import persisted

HASH_SEED = 42
INDEX_SETS = [s for s in combinations(range(8), 4) if s[0] ^ s[1] ^ s[2] ^ s[3] == 0]
MOST_BITS = 3
BLOCK = 1024


def fingerprint(text: str | None, words: int) -> int:
    """SimHash of all shingles of ``words`` words, lower-cased in ASCII; 0 for a text without words."""
    found = (text or "").encode().lower().split()
    if not found:
        return 0
    joined = b" ".join(found)
    ends = np.cumsum([len(w) + 1 for w in found]) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    n = max(1, len(found) - words + 1)
    spans = zip(starts[:n].tolist(), ends[-n:].tolist())
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(joined[a:b], HASH_SEED) for a, b in spans), np.uint64, n)
    ones = np.zeros(64, np.int64)
    for low in range(0, n, 65536):
        ones += np.unpackbits(hashes[low : low + 65536].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > n, bitorder="little").view(np.int64)[0])


def _masks() -> list[int]:
    masks = (sum(0xFF << 8 * position for position in s) for s in INDEX_SETS)
    return [m - (1 << 64) if m >> 63 else m for m in masks]


def _close_pairs(prints: np.ndarray, side: np.ndarray, most_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Pairs that share enough positional bytes and differ in at most ``most_bits`` bits."""
    left, right = (np.flatnonzero(side == s) for s in (0, 1))
    right = right if len(right) else left
    found = []
    for low in range(0, len(left), 256):
        rows = left[low : low + 256]
        differing = prints[rows, None] ^ prints[None, right]
        shared = (differing[..., None].view(np.uint8) == 0).sum(axis=-1)
        i, j = np.nonzero(shared >= 8 - most_bits)
        close = np.bitwise_count(differing[i, j]) <= most_bits
        found.append((rows[i[close]], right[j[close]]))
    return np.concatenate([f[0] for f in found]), np.concatenate([f[1] for f in found])


def links_between(prints: DataFrame, most_bits: int) -> DataFrame:
    """Links ``a, b`` that connect all distinct values of ``print`` within ``most_bits`` bits of each other.

    A group of linked fingerprints is tied to its smallest one, so a group of thousands
    gives thousands of rows, not every pair.
    """
    if not 0 <= most_bits <= MOST_BITS:
        raise ValueError(f"the index finds fingerprints up to {MOST_BITS} bits apart")
    sets = F.array(*(F.struct(F.lit(k).alias("set"), F.lit(m).cast("long").alias("mask")) for k, m in enumerate(_masks())))
    listed = prints.select("print", F.explode(sets).alias("s")).select("print", "s.set", F.col("print").bitwiseAND(F.col("s.mask")).alias("bytes"))
    groups = (
        meeting_groups(listed, ["set", "bytes"], "print", BLOCK)
        .groupBy("set", "bytes", "meeting")
        .agg(F.collect_list(F.struct("print", "side")).alias("members"))
        .select("members")
    )

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            members = batch.column(0)
            flat, ends = members.flatten(), np.cumsum(members.value_lengths().to_numpy(zero_copy_only=False))
            prints, side = flat.field("print").to_numpy(), flat.field("side").to_numpy()
            a, b, low = [], [], 0
            for high in ends.tolist():
                own = np.ascontiguousarray(prints[low:high]).view(np.uint64)
                i, j = _close_pairs(own, side[low:high], most_bits)
                root = smallest_reachable(high - low, i, j)
                tied = np.flatnonzero(root != np.arange(high - low))
                a.append(prints[low:high][tied])
                b.append(prints[low:high][root[tied]])
                low = high
            if a:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(a)), pa.array(np.concatenate(b))], names=["a", "b"])

    return groups.mapInArrow(link, "a long, b long")


def simhash_groups(docs: DataFrame, words: int = 3, most_bits: int = 3) -> DataFrame:
    """``doc_id, fingerprint, component_id`` for every row of ``docs``.

    Documents are linked when their fingerprints differ in at most ``most_bits`` bits, and
    ``component_id`` is the smallest ``doc_id`` reachable over links.  Null and empty texts have
    fingerprint zero and are linked like any other.  Repeated rows give repeated results, a
    null ``doc_id`` belongs to its group but never names it unless the whole group has none,
    and other columns are not read.
    """

    @F.pandas_udf("long")
    def prints(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(t, words) for t in texts], dtype="int64")

    own = persisted(docs.select(F.col("doc_id").cast("long"), prints(F.col("text").cast("string")).alias("print")), "simhash")
    smallest = persisted(own.groupBy("print").agg(F.min("doc_id").alias("doc_id")), "simhash")
    groups = connected_components(links_between(smallest.select("print"), most_bits), "simhash")
    named = smallest.join(groups, smallest["print"] == groups["node"], "left").select(
        "print", "doc_id", F.coalesce("component", "print").alias("component")
    )
    named = persisted(named, "simhash")
    lowest = named.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    ids = persisted(named.join(lowest, "component").select("print", "component_id"), "simhash")
    return own.join(ids, "print").select("doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")


def first_of_each_group(docs: DataFrame, words: int = 3, most_bits: int = 3) -> DataFrame:
    """``docs`` with one document of each near-duplicate group: that with the smallest ``doc_id``.

    All columns stay.  Rows that repeat a ``doc_id`` are one document and leave one row;
    rows without a ``doc_id`` cannot be told apart and all stay.
    """
    first = simhash_groups(docs, words, most_bits).where("doc_id = component_id").select("doc_id").distinct()
    return docs.join(first, "doc_id", "left_semi").dropDuplicates(["doc_id"]).unionByName(docs.where("doc_id is null"))
