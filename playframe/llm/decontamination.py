"""Find benchmark passages in training documents, even with some words changed.

Spaced seeds hash the words at fixed positions and ignore those between them, so a
changed word spoils only the seeds that look at it.  The seeds hit every passage of
``LEAST_WORDS`` or more words of which up to a fifth were replaced.  Seeds of benchmark and documents are
joined by hash, and around each hit the passage is compared word by word.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import cycle
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playframe.llm.storage import open_store, write_table
from playframe.session import run_dir

SEEDS = ((0, 2, 4, 5, 6), (0, 1, 5, 6, 8), (0, 1, 2, 4, 5))
#: Ten words with two changed can escape the others.
TEN_WORD_SEED = (0, 1, 3, 4, 8)
LEAST_WORDS = 9
LEAST_SHARE = 0.8
STRETCH = 30
BLOCK_CHARS = 32_000_000
#: Seed hits and compared words that are held at once, however often a text repeats itself.
HITS_AT_ONCE = 1 << 20

WORD = re.compile(r"\w+")
FACTORS = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93, 0xA0761D6478BD642F], np.uint64)
FILTER_BITS = 22
LEAKS = "doc_id long, item_id long, doc_word long, item_word long, compared long, share double"


def seeds_for(n: int) -> tuple[tuple[int, ...], ...]:
    """Seeds for an item of ``n`` words; a short one has a single seed, which looks at every word."""
    if n < LEAST_WORDS:
        return (tuple(range(n)),)
    return (*SEEDS, TEN_WORD_SEED) if n == 10 else SEEDS


class Entries(NamedTuple):
    """Seeds of benchmark items in order of their hashes: the item's number and the seed's place in it."""

    hashes: np.ndarray
    owners: np.ndarray
    places: np.ndarray

    def only(self, which: np.ndarray) -> Entries:
        return Entries(*(column[which] for column in self))


def _seed_hashes(ids: np.ndarray, seed: tuple[int, ...], number: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions where all words that the seed looks at are benchmark words, and their hashes."""
    n = len(ids) - seed[-1]
    if n <= 0:
        return np.empty(0, np.int64), np.empty(0, np.uint64)
    known = np.ones(n, bool)
    for offset in seed:
        known &= ids[offset : offset + n] > 0
    at = np.flatnonzero(known)
    hashes = np.full(len(at), number + 1, np.uint64)
    for offset, factor in zip(seed, cycle(FACTORS)):
        hashes = (hashes ^ ids[at + offset].astype(np.uint64)) * factor
        hashes ^= hashes >> np.uint64(29)
    return at, hashes


def _after_equal(at: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Whether the seed one word earlier has the same hash, as in a run of one word."""
    same = np.zeros(len(at), bool)
    same[1:] = (at[1:] == at[:-1] + 1) & (hashes[1:] == hashes[:-1])
    return same


def _ranges(tables: tuple[Entries, Entries], hashes: np.ndarray, repeated: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First entry and number of entries with each hash, in the second table for repeated ones."""
    low, high = np.zeros((2, len(hashes)), np.int64)
    for table, which in zip(tables, (~repeated, repeated)):
        low[which], high[which] = (np.searchsorted(table.hashes, hashes[which], side) for side in ("left", "right"))
    return low, high - low


class Match(NamedTuple):
    """How well an item agrees with a place of a document; better ones compare as smaller."""

    minus_share: float
    doc_word: int
    item_word: int
    compared: int


class PassageIndex:
    """Seeds of one block of benchmark items, built anew in each Python worker."""

    def __init__(self, items: list[tuple[int | None, str]]):
        self.vocabulary: dict[str, int] = {}
        self.items = []
        for item_id, text in items:
            words = WORD.findall(text.lower())
            if words:
                ids = [self.vocabulary.setdefault(w, len(self.vocabulary) + 1) for w in words]
                self.items.append((item_id, np.array(ids, np.int64)))
        #: Only seeds that some item needs are looked up in documents.
        self.seeds = list(dict.fromkeys(seed for _, ids in self.items for seed in seeds_for(len(ids))))
        parts = [(np.empty(0, np.uint64), np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, bool))]
        for k, (_, ids) in enumerate(self.items):
            for seed in seeds_for(len(ids)):
                at, h = _seed_hashes(ids, seed, self.seeds.index(seed))
                parts.append((h, np.full(len(at), k), at, _after_equal(at, h)))
        hashes, owners, places, repeated = (np.concatenate(c) for c in zip(*parts))
        order = np.argsort(hashes, kind="stable")
        self.entries = Entries(hashes, owners, places).only(order)
        self.run_starts = self.entries.only(~repeated[order])
        self.filter = np.zeros(1 << FILTER_BITS, bool)
        self.filter[hashes >> np.uint64(64 - FILTER_BITS)] = True

    def _places(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Words of a document, in order, where a seed may hit, with its hash and whether it only continues a run."""
        parts = [(np.empty(0, np.int64), np.empty(0, np.uint64), np.empty(0, bool))]
        for number, seed in enumerate(self.seeds):
            at, hashes = _seed_hashes(ids, seed, number)
            likely = self.filter[hashes >> np.uint64(64 - FILTER_BITS)]
            parts.append((at[likely], hashes[likely], _after_equal(at, hashes)[likely]))
        at, hashes, repeated = (np.concatenate(c) for c in zip(*parts))
        order = np.argsort(at, kind="stable")
        return at[order], hashes[order], repeated[order]

    def _best_match(self, ids: np.ndarray, item: np.ndarray, starts: np.ndarray) -> Match | None:
        """The best match of an item that begins at one of ``starts``, if any is good enough."""
        best, n = None, len(item)
        for start in np.array_split(starts, 1 + len(starts) * n // HITS_AT_ONCE):
            at = start[:, None] + np.arange(n)
            equal = (ids.take(at, mode="clip") == item) & (at >= 0) & (at < len(ids))
            counts = equal.sum(axis=1)
            hopeful = counts >= LEAST_SHARE * min(n, STRETCH)
            if not hopeful.any():
                continue
            start, equal, share = start[hopeful], equal[hopeful], counts[hopeful] / n
            low, high = np.maximum(0, -start), np.minimum(n, len(ids) - start)
            compared = high - low
            if n > STRETCH:
                sums = np.pad(np.cumsum(equal, axis=1), ((0, 0), (1, 0)))
                stretches = (sums[:, STRETCH:] - sums[:, :-STRETCH]) / STRETCH
                first = np.arange(n - STRETCH + 1)
                stretches[(first < low[:, None]) | (first + STRETCH > high[:, None])] = 0
                own = np.flatnonzero(share < LEAST_SHARE)
                low[own] = stretches[own].argmax(axis=1)
                share[own], compared[own] = stretches[own, low[own]], STRETCH
            i = np.lexsort((start + low, -share))[0]
            if share[i] >= LEAST_SHARE:
                match = Match(-float(share[i]), int(start[i] + low[i]), int(low[i]), int(compared[i]))
                best = min(match, best or match)
        return best

    def leaks(self, text: str | None) -> list[tuple[int | None, int, int, int, float]]:
        """The best match of each leaked item: item id, first document and item word, words compared, share equal.

        Hits are taken in slices.  Two runs of one word meet only where one of them begins,
        and an item found word for word is not looked up in what follows, so repetitive
        texts need neither much memory nor many comparisons.
        """
        if not text or not self.items:
            return []
        get = self.vocabulary.get
        ids = np.array([get(w, 0) for w in WORD.findall(text.lower())], np.int64)
        at, hashes, repeated = self._places(ids)
        tables, best = (self.entries, self.run_starts), {}
        low, counts = _ranges(tables, hashes, repeated)
        while len(at):
            stop = max(1, int(np.searchsorted(np.cumsum(counts), HITS_AT_ONCE, "right")))
            owners, starts = [], []
            for table, which in zip(tables, (~repeated[:stop], repeated[:stop])):
                n = counts[:stop][which]
                mine = np.repeat(np.arange(len(n)), n)
                entry = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n) + low[:stop][which][mine]
                owners.append(table.owners[entry])
                starts.append(at[:stop][which][mine] - table.places[entry])
            pairs = np.unique(np.stack([np.concatenate(owners), np.concatenate(starts)]), axis=1)
            found, first = np.unique(pairs[0], return_index=True)
            done = []
            for k, own in zip(found.tolist(), np.split(pairs[1], first[1:])):
                item_id, item = self.items[k]
                match = self._best_match(ids, item, own)
                if match:
                    best[item_id] = min(match, best.get(item_id, match))
                    if match.minus_share == -1 and match.doc_word <= at[stop - 1]:
                        done.append(k)
            at, hashes, repeated, low, counts = (column[stop:] for column in (at, hashes, repeated, low, counts))
            if done and len(at):
                tables = tuple(t.only(~np.isin(t.owners, done)) for t in tables)
                low, counts = _ranges(tables, hashes, repeated)
        return [(i, m.doc_word, m.item_word, m.compared, -m.minus_share) for i, m in sorted(best.items(), key=lambda x: (x[0] is not None, x[0] or 0))]


def benchmark_blocks(benchmark: DataFrame) -> list[str]:
    """Folders in shared storage, each with about ``BLOCK_CHARS`` characters of the benchmark's items."""
    items = benchmark.select(F.col("item_id").cast("long"), F.col("text").cast("string")).where("text is not null").distinct()
    chars = items.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks, folder = 1 + chars // BLOCK_CHARS, run_dir(benchmark.sparkSession, "benchmark")
    for k in range(blocks):
        write_table(items.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == k).coalesce(1), f"{folder}/{k}")
    return [f"{folder}/{k}" for k in range(blocks)]


@lru_cache(maxsize=1)
def _index_of(block: str) -> PassageIndex:
    """The index of a stored block, read and built once per Python worker."""
    store, path = open_store(block)
    files = [f.path for f in store.get_file_info(fs.FileSelector(path)) if f.path.endswith(".parquet")]
    columns = ["item_id", "text"]
    return PassageIndex([row for f in files for row in zip(*(pq.read_table(f, columns=columns, filesystem=store)[c].to_pylist() for c in columns))])


def find_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """One row for each document and each benchmark item that it contains.

    An item has leaked when at least ``LEAST_SHARE`` of its words stand in the document at
    their places, or of any ``STRETCH`` words on end of a longer item.  Case and punctuation
    do not count.  Items under ``LEAST_WORDS`` words match word for word only; null texts and
    texts without words match nothing.  Repeated documents give repeated rows, repeated items
    count once, items without an id count as one item with a null ``item_id``, and other
    columns are not read.
    """
    texts, found = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")), None
    for block in benchmark_blocks(benchmark):

        def search(batches: Iterator[pa.RecordBatch], block=block) -> Iterator[pa.RecordBatch]:
            index = _index_of(block)
            for batch in batches:
                rows = [(d, *leak) for d, t in zip(*(c.to_pylist() for c in batch.columns)) for leak in index.leaks(t)]
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(c, pa.float64() if k == 5 else pa.int64()) for k, c in enumerate(zip(*rows))], names=[c.split()[0] for c in LEAKS.split(", ")])

        part = texts.mapInArrow(search, LEAKS)
        found = part if found is None else found.unionByName(part)
    return found


def _clean(block: str) -> Column:
    """Whether a document has no item of one stored block."""

    @F.pandas_udf("boolean")
    def clean(texts: pd.Series) -> pd.Series:
        index = _index_of(block)
        return pd.Series([not index.leaks(t) for t in texts], dtype=bool)

    return clean(F.col("text").cast("string"))


def without_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs``, all columns, without the documents that contain a benchmark item (see ``find_leaks``)."""
    for block in benchmark_blocks(benchmark):
        docs = docs.where(_clean(block))
    return docs
