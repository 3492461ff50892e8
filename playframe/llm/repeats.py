"""Remove long strings that occur more than once in a corpus, by a depth-limited radix sort.

Two suffixes matter to each other only if they agree in their first ``length`` bytes, so they
are sorted just that deep, in two passes.  A suffix that stands alone after a pass drops out, and
groups left after the second pass are exactly the repeated strings.

The first digit of a suffix is most of its ``length`` bytes, from its anchor on: the place near its
start where the hash of so many bytes is smallest, which equal suffixes share.  Neighbouring
suffixes mostly have the same anchor and go through the first pass as one bundle.  A bundle that
recurs with all its bytes is repeated as a whole.  Only groups whose bundles differ, as at the edges
of a repeated passage, are refined by the second digit, all ``length`` bytes of each suffix.

Documents are numbered into blocks.  Each block sorts its own suffixes and lists every distinct
digit once; Spark brings equal digits of all blocks together.  A passage that stands in every
document so costs one entry a block, however many copies there are.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playframe.llm.storage import Workspace, persisted

#: The first hash tells digits apart, the second one deals them into buckets and so lengthens it as data grows.
BASES = (0x9E3779B97F4A7C15, 0xD6E8FEB86659FD93)
#: Suffixes are sorted about a segment of text at a time; places in it take so many bits.
SEGMENT = 1 << 18
PLACE_BITS = 20
BLOCK_BITS = 10
BUCKET_BYTES = 1 << 24

#: What an entry stands for: the first digit of a bundle, all bytes of a bundle, or all bytes of one suffix.
DIGIT, BUNDLE, SUFFIX = range(3)

ENTRIES = "kind int, bucket long, block long, keys binary, notes binary"
TOLD = "kind int, block long, keys binary, notes binary"
RESULT = "doc_id long, n_bytes long, kept binary, removed array<struct<low: long, high: long>>"


def bundle_width(length: int) -> int:
    """How many neighbouring suffixes can share an anchor: a power of two, at most half the length."""
    if length < 2:
        raise ValueError("strings must have two bytes or more")
    return 1 << min(7, (length // 2).bit_length() - 1)


@lru_cache(maxsize=1)
def _tables() -> tuple[np.ndarray, list[tuple[np.ndarray, np.ndarray]]]:
    """A random number for each byte, and the powers of each base and of its inverse."""
    one = np.ones(1, np.uint64)

    def powers(base: int) -> np.ndarray:
        return np.concatenate((one, np.cumprod(np.full((1 << PLACE_BITS) - 1, base, np.uint64))))

    return np.random.default_rng(5).integers(1, 1 << 63, 256, np.uint64), [(powers(b), powers(pow(b, -1, 1 << 64))) for b in BASES]


class _Suffixes:
    """The suffixes of some pieces of text, in bundles that share an anchor.

    ``low`` and ``high`` are the first and last start in each bundle, as places in the joined pieces.
    """

    def __init__(self, pieces: list[tuple[int, int, bytes]], length: int):
        self.rows, self.offsets = (np.array([p[i] for p in pieces], np.int64) for i in (0, 1))
        data, self._length = np.frombuffer(b"".join(p[2] for p in pieces), np.uint8), length
        sizes = np.array([len(p[2]) for p in pieces], np.int64)
        self.begins = np.cumsum(sizes) - sizes
        of_byte, powers = _tables()
        numbers, self._sums = of_byte[data], []
        for power, _ in powers:
            sums = np.zeros(len(data) + 1, np.uint64)
            np.cumsum(numbers * power[: len(data)], out=sums[1:])
            self._sums.append(sums)

        width = bundle_width(length)
        depth = length - width + 1
        h = (self._sums[0][depth:] - self._sums[0][:-depth]) * powers[0][1][: len(data) - depth + 1]
        h ^= h >> np.uint64(32)
        h *= np.uint64(BASES[1])
        least = (h >> np.uint64(PLACE_BITS) << np.uint64(PLACE_BITS)) | np.arange(len(h), dtype=np.uint64)
        step = 1
        while step < width:
            least = np.minimum(least[:-step], least[step:])
            step *= 2
        starts = _ranges(self.begins, self.begins + sizes - length)
        anchors = (least[starts] & np.uint64((1 << PLACE_BITS) - 1)).astype(np.int64)
        first = np.flatnonzero(np.concatenate(([True], anchors[1:] != anchors[:-1])))
        self.low, self.high = starts[first], starts[np.append(first[1:], len(starts)) - 1]
        self.digits = self.hashes(anchors[first], anchors[first] + depth)
        self.bundles = self.hashes(self.low, self.high + length)

    def hashes(self, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        """Both hashes of the bytes from each ``low`` up to ``high``."""
        return np.stack([(sums[high] - sums[low]) * inverse[low] for sums, (_, inverse) in zip(self._sums, _tables()[1])])

    def spans(self, low: np.ndarray, high: np.ndarray) -> Iterator[tuple[int, int, int]]:
        """Row, first and last place of the bytes under all strings that start from each ``low`` through ``high``."""
        if not len(low):
            return
        order = np.argsort(low)
        low, high = low[order], high[order]
        piece = np.searchsorted(self.begins, low, "right") - 1
        new = np.flatnonzero(np.concatenate(([True], (low[1:] > high[:-1] + self._length) | (piece[1:] != piece[:-1]))))
        piece, shift = piece[new], (self.offsets - self.begins)[piece[new]]
        yield from zip(self.rows[piece].tolist(), (low[new] + shift).tolist(), (high[np.append(new[1:], len(low)) - 1] + self._length + shift).tolist())


def _ranges(low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """All numbers from each ``low`` through ``high``, one range after the other."""
    sizes = high - low + 1
    return np.repeat(low - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())


def _suffixes(texts: list[bytes], length: int) -> Iterator[_Suffixes]:
    """The suffixes of all texts with ``length`` bytes or more, a bounded number at a time.

    Long texts are cut at fixed places, so a text gives the same bundles in every pass.
    """
    pieces, size = [], 0
    for row, raw in enumerate(texts):
        for low in range(0, len(raw) - length + 1, SEGMENT):
            pieces.append((row, low, raw[low : low + SEGMENT + length - 1]))
            size += len(pieces[-1][2])
            if size >= SEGMENT:
                yield _Suffixes(pieces, length)
                pieces, size = [], 0
    if pieces:
        yield _Suffixes(pieces, length)


def _sorted_groups(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The order that sorts ``keys``, and where each group of equal ones begins in it."""
    order = np.argsort(keys, kind="stable")
    ranked = keys[order]
    return order, np.flatnonzero(np.concatenate((np.ones(min(1, len(keys)), bool), ranked[1:] != ranked[:-1])))


def _listed(kind: int, block: int, hashes: np.ndarray, wholes: np.ndarray | None, buckets: int) -> pa.RecordBatch:
    """A block's distinct hashes, one row per bucket.

    The note on a first digit is the one bundle that has it in this block, or 0 for several; on
    others it is 1 if the block has them more than once.
    """
    order, begins = _sorted_groups(hashes[0])
    if not len(order):
        columns = [[], [], [], [], []]
    else:
        if wholes is None:
            notes = (np.diff(np.append(begins, len(order))) > 1).astype(np.uint64)
        else:
            least, most = (f.reduceat(wholes[order], begins) for f in (np.minimum, np.maximum))
            notes = np.where(least == most, least, np.uint64(0))
        keys, second = hashes[:, order[begins]]
        bucket = ((second >> np.uint64(16)) % np.uint64(buckets)).astype(np.int64)
        by_bucket, cuts = _sorted_groups(bucket)
        lists = [[x.tobytes() for x in np.split(column[by_bucket], cuts[1:])] for column in (keys, notes)]
        columns = [[kind] * len(cuts), bucket[by_bucket][cuts], [block] * len(cuts), *lists]
    types = (pa.int32(), pa.int64(), pa.int64(), pa.binary(), pa.binary())
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names=["kind", "bucket", "block", "keys", "notes"])


def _numbers(column: pa.ChunkedArray) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.uint64)


def _compared(entries: pa.Table) -> pa.Table:
    """Tells each block which of its first digits have differing bundles, and which bundles or suffixes are repeated.

    The note is 1 for the first block that lists a hash.
    """
    kind, keys, notes = entries["kind"][0].as_py(), _numbers(entries["keys"]), _numbers(entries["notes"])
    order, begins = _sorted_groups(keys)
    sizes = np.diff(np.append(begins, len(order)))
    most = np.maximum.reduceat(notes[order], begins)
    if kind == DIGIT:
        least = np.minimum.reduceat(notes[order], begins)
        chosen = (least != most) | (least == 0)
    else:
        chosen = (sizes > 1) | (most > 0)
    told, first = np.zeros(len(keys), bool), np.zeros(len(keys), np.uint64)
    told[order] = np.repeat(chosen, sizes)
    first[order[begins]] = 1
    out, low = [], 0
    for block, size in zip(entries["block"].to_pylist(), (len(x) // 8 for x in entries["keys"].to_pylist())):
        own = slice(low, low + size)
        if told[own].any():
            out.append((kind, block, keys[own][told[own]].tobytes(), first[own][told[own]].tobytes()))
        low += size
    columns = list(zip(*out)) if out else [[]] * 4
    types = (pa.int32(), pa.int64(), pa.binary(), pa.binary())
    return pa.table([pa.array(c, t) for c, t in zip(columns, types)], names=["kind", "block", "keys", "notes"])


class _Told:
    """What a block was told about its hashes of one kind."""

    def __init__(self, told: pa.Table, kind: int):
        rows = told.filter(pa.array(told["kind"].to_numpy() == kind))
        keys, notes = _numbers(rows["keys"]), _numbers(rows["notes"])
        self._keys, self._first = np.sort(keys), np.sort(keys[notes > 0])

    def has(self, keys: np.ndarray) -> np.ndarray:
        """Whether each key was told."""
        return _among(self._keys, keys)

    def starts_with(self, keys: np.ndarray) -> np.ndarray:
        """Whether each key was told and this block is the first to list it."""
        return _among(self._first, keys)


def _among(known: np.ndarray, keys: np.ndarray) -> np.ndarray:
    if not len(known):
        return np.zeros(len(keys), bool)
    return known[np.minimum(np.searchsorted(known, keys), len(known) - 1)] == keys


def _first_pass(block: int, texts: list[bytes], length: int, buckets: int) -> Iterator[pa.RecordBatch]:
    found = [(s.digits, s.bundles) for s in _suffixes(texts, length)]
    if found:
        digits, bundles = (np.concatenate(x, axis=1) for x in zip(*found))
        yield _listed(DIGIT, block, digits, bundles[0], buckets)
        yield _listed(BUNDLE, block, bundles, None, buckets)


def _second_pass(block: int, texts: list[bytes], told: pa.Table, length: int, buckets: int) -> pa.Table:
    """Suffixes in groups that the first digit leaves open, with one copy of each repeated bundle for others to meet."""
    mixed, repeated, found = _Told(told, DIGIT), _Told(told, BUNDLE), [np.zeros((2, 0), np.uint64)]
    for s in _suffixes(texts, length):
        left = mixed.has(s.digits[0]) & (~repeated.has(s.bundles[0]) | repeated.starts_with(s.bundles[0]))
        starts = _ranges(s.low[left], s.high[left])
        found.append(s.hashes(starts, starts + length))
    return pa.Table.from_batches([_listed(SUFFIX, block, np.concatenate(found, axis=1), None, buckets)])


def _merged(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Maximal runs of the bytes that the spans cover."""
    runs: list[list[int]] = []
    for low, high in sorted(spans):
        if runs and low <= runs[-1][1]:
            runs[-1][1] = max(runs[-1][1], high)
        else:
            runs.append([low, high])
    return [(a, b) for a, b in runs]


def _cut(docs: pa.Table, texts: list[bytes], told: pa.Table, length: int) -> pa.Table:
    """A block's documents without the bytes of repeated strings."""
    mixed, repeated, again = (_Told(told, kind) for kind in (DIGIT, BUNDLE, SUFFIX))
    spans: list[list[tuple[int, int]]] = [[] for _ in texts]
    for s in _suffixes(texts, length):
        whole = repeated.has(s.bundles[0])
        left = mixed.has(s.digits[0]) & ~whole
        starts = _ranges(s.low[left], s.high[left])
        starts = starts[again.has(s.hashes(starts, starts + length)[0])]
        for row, low, high in s.spans(np.concatenate((s.low[whole], starts)), np.concatenate((s.high[whole], starts))):
            spans[row].append((low, high))
    kept, removed = [], []
    for raw, own in zip(texts, spans):
        runs, parts, at = _merged(own), [], 0
        for low, high in runs:
            parts.append(raw[at:low])
            at = high
        kept.append(b"".join([*parts, raw[at:]]))
        removed.append([{"low": a, "high": b} for a, b in runs])
    types = pa.list_(pa.struct([("low", pa.int64()), ("high", pa.int64())]))
    return pa.table(
        [docs["doc_id"], pa.array(map(len, texts), pa.int64()), pa.array(kept, pa.binary()), pa.array(removed, types)],
        names=["doc_id", "n_bytes", "kept", "removed"],
    )


def _encoded(column: pa.ChunkedArray | pa.Array) -> list[bytes]:
    return [text or b"" for text in column.cast(pa.binary()).to_pylist()]


def remove_repeats(docs: DataFrame, length: int = 400) -> DataFrame:
    """``doc_id, n_bytes, kept, removed`` for every row of ``docs``.

    Removed is each byte of the UTF-8 text that lies in a string of ``length`` bytes which also
    starts anywhere else, in the same document or another one; ``kept`` has the other bytes and
    ``removed`` the maximal removed runs.  All copies go, the first one too.  Null texts are empty,
    repeated rows count as documents of their own and repeat each other, a null ``doc_id`` is
    allowed, and other columns are not read.
    """
    bundle_width(length)

    def first(batches: Iterator[pa.RecordBatch], buckets: int) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            blocks = batch.column(2).to_numpy()
            cuts = (np.flatnonzero(np.diff(blocks)) + 1).tolist()
            for low, high in zip([0, *cuts], [*cuts, len(blocks)]):
                if high > low:
                    yield from _first_pass(int(blocks[low]), _encoded(batch.column(1).slice(low, high - low)), length, buckets)

    def second(own: pa.Table, told: pa.Table, buckets: int) -> pa.Table:
        return _second_pass(own["block"][0].as_py(), _encoded(own["text"]), told, length, buckets)

    place = F.shiftright(F.monotonically_increasing_id(), BLOCK_BITS)
    with Workspace(docs.sparkSession, "repeats") as work:
        texts = work.keep(docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).withColumn("block", place))
        buckets = 1 + (texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // BUCKET_BYTES
        digits = texts.mapInArrow(lambda batches: first(batches, buckets), ENTRIES)
        told = work.keep(digits.groupBy("kind", "bucket").applyInArrow(_compared, TOLD))
        suffixes = texts.groupBy("block").cogroup(told.groupBy("block")).applyInArrow(lambda own, told: second(own, told, buckets), ENTRIES)
        again = work.keep(suffixes.groupBy("kind", "bucket").applyInArrow(_compared, TOLD))
        everything = told.unionByName(again).groupBy("block")
        rest = texts.groupBy("block").cogroup(everything).applyInArrow(lambda own, told: _cut(own, _encoded(own["text"]), told, length), RESULT)
        return persisted(rest, "repeats")
