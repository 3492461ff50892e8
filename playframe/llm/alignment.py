"""How the tokens of two tokenizers correspond, counted over a corpus.

Both tokenizers read the same bytes.  Offsets where a token of each ends cut a text into groups,
and tokens of one group are linked.  Most groups hold one token of each side with the same
bytes: an array from ids of the first vocabulary to ids of the second one names these pairs in
advance, and their documents are counted in a vector as long as the vocabulary.  Only
the other pairs are exchanged.

No token of either side reaches over the end of a word.  Documents are taken in blocks, the
distinct words of a block are joined to one text, and this text is encoded and aligned as a
whole.  A block then lists each of its pairs once, however often it occurs there.

What is known of a block is stored in many small rows, one per document and one per slice of its
arrays.  Spark handles rows by the hundred and thousand, so a row must not hold a whole block.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from functools import lru_cache
from hashlib import sha256
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playframe.llm.storage import Workspace, persisted

BLOCK_BYTES = 1 << 22
SLICE_WORDS = 2000
#: How many items of each array a stored row holds.
SLICE_ITEMS = 1 << 12

DOC = {c: pa.int64() for c in ("doc_id", "n_a", "n_b", "n_groups", "n_links")} | {"groups_sha256": pa.string(), "words": pa.binary(), "times": pa.binary()}
ARRAYS = {"ends": np.int32, "codes": np.int32, "uses": np.int64, "pairs": np.int64, "same_docs": np.int32}
#: A row describes a document, or has the items of the block's arrays from ``place`` on.
BLOCKS = f"""block long, doc_id long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, words binary, times binary,
 place long, {", ".join(f"{c} binary" for c in ARRAYS)}"""
RESULT = "doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups_sha256 string"

_WORD = re.compile(r"[ \n]*[^ \n]+|[ \n]+")
_OTHER_SPACE = re.compile(r"[^\S \n]")
#: How byte-level tokenizers part a text before they merge bytes.
_PARTS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


class Words(NamedTuple):
    """Words in both vocabularies.

    ``stats`` has the numbers of A tokens, B tokens, groups and links of each word, ``groups`` its ids
    as text.  Links of word ``i`` stand from ``ends[i]`` to ``ends[i + 1]``: ``links`` has id pairs as one
    number each, and ``uses`` how often a pair is linked in the word.
    """

    stats: np.ndarray
    groups: list[str]
    ends: np.ndarray
    links: np.ndarray
    uses: np.ndarray


def _vocabulary(file: str) -> list[bytes]:
    """Bytes of each id of a byte-level tokenizer file; special tokens have none."""
    from tokenizers import pre_tokenizers

    with open(file, encoding="utf-8") as source:
        model = json.load(source)["model"]
    vocabulary = model["vocab"]
    merged = [vocabulary["".join(m) if isinstance(m, list) else m.replace(" ", "")] for m in model["merges"]]
    if merged != sorted(merged):
        raise ValueError(f"ids of {file} do not follow the order of its merges")
    # Letters of the byte-level alphabet stand for their own code, those beyond 255 for the bytes left over.
    alphabet = sorted(pre_tokenizers.ByteLevel.alphabet())
    byte_of = {c: ord(c) for c in alphabet if ord(c) < 256}
    byte_of |= zip((c for c in alphabet if ord(c) > 255), sorted(set(range(256)) - set(byte_of.values())))
    made = {*merged, *(vocabulary[c] for c in alphabet)}
    tokens = [b""] * (max(vocabulary.values()) + 1)
    for token, i in vocabulary.items():
        if i in made:
            tokens[i] = bytes(byte_of[c] for c in token)
    return tokens


class Aligner:
    """Aligns words of a byte-level tokenizer file (A) with those of a sentencepiece model (B)."""

    def __init__(self, file_a: str, file_b: str):
        from sentencepiece import SentencePieceProcessor
        from tiktoken import Encoding

        self.bytes_a, self._b = _vocabulary(file_a), SentencePieceProcessor(model_file=file_b)
        self._a = Encoding("a", pat_str=_PARTS, mergeable_ranks={t: i for i, t in enumerate(self.bytes_a) if t}, special_tokens={})
        pieces = [self._b.id_to_piece(i) for i in range(self._b.get_piece_size())]
        self.bytes_b = [bytes([int(p[3:5], 16)]) if self._b.is_byte(i) else p.replace("\u2581", " ").encode() for i, p in enumerate(pieces)]
        # Where a byte has a piece of its own beside its fallback, the piece counts.
        ids_b = {self.bytes_b[i]: i for i in sorted(range(len(pieces)), key=self._b.is_byte, reverse=True)}
        self.same = np.array([ids_b.get(t, -1) if t else -1 for t in self.bytes_a], np.int64)
        self.size_a, self.size_b = len(self.bytes_a), len(pieces)
        self._lengths = [np.array([len(t) for t in side], np.int64) for side in (self.bytes_a, self.bytes_b)]
        self._texts = [f"{i}{end}" for end in ",|" for i in range(self.size_a)] + [f"{i}{end}" for end in ",;\n" for i in range(self.size_b)]
        self._whole = any(re.search("[^\\s\u2581][ \\n\u2581]", p) for p in pieces)

    def words(self, text: str) -> list[str]:
        """Parts of ``text`` that both tokenizers encode on their own; each starts with a space or line end."""
        return [text] if self._whole or _OTHER_SPACE.search(text) else _WORD.findall(text)

    def _encode(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        slices, own = [], []
        for word in words:
            own.append(word)
            # What follows white space could share a token with it.
            if len(own) == SLICE_WORDS or self._whole or word[-1].isspace():
                slices.append("".join(own))
                own = []
        slices.append("".join(own))
        a = [self._a.encode_ordinary(text) for text in slices]
        # The model puts a space before what it reads; with the line end after it, it is cut off again.
        b = [ids[2:] for ids in self._b.encode(["\n" + text for text in slices], num_threads=1)]
        return np.fromiter(chain.from_iterable(a), np.int64), np.fromiter(chain.from_iterable(b), np.int64)

    def _spells(self, ids: list[int], text: str) -> bool:
        return b"".join(map(self.bytes_b.__getitem__, ids)) == text.encode()

    def misspelt(self, words: list[str]) -> set[int]:
        """Places of words whose tokens of B have other bytes; a token of A always stands for its own bytes."""
        encoded = self._b.encode(["\n" + word for word in words], num_threads=1)
        return {i for i, (ids, word) in enumerate(zip(encoded, words)) if not self._spells(ids[2:], word)}

    def align(self, words: list[str]) -> Words | None:
        """All words at once, or None if the tokens of B do not spell them."""
        a, b = self._encode(words)
        if not self._spells(b.tolist(), "".join(words)):
            return None
        ends_a, ends_b = (np.cumsum(lengths[ids]) for lengths, ids in zip(self._lengths, (a, b)))
        last_a, last_b = np.isin(ends_a, ends_b), np.isin(ends_b, ends_a)
        groups = ends_a[last_a]
        group_a, group_b = np.searchsorted(groups, ends_a), np.searchsorted(groups, ends_b)
        ends_of_a, ends_of_b = (_ends(np.bincount(g, minlength=len(groups))) for g in (group_a, group_b))
        word_ends = np.cumsum([len(word.encode()) for word in words])
        word = np.searchsorted(word_ends, groups)
        n_a, n_b = np.diff(ends_of_a), np.diff(ends_of_b)
        of_word = _ends(np.bincount(word, minlength=len(words)))
        stats = np.stack([_sums(n, of_word) for n in (n_a, n_b, np.ones_like(n_a), n_a * n_b)], axis=1)

        codes = np.empty(len(a) + len(b), np.int64)
        codes[np.arange(len(a)) + ends_of_b[group_a]] = a + self.size_a * last_a
        codes[np.arange(len(b)) + ends_of_a[group_b + 1]] = 2 * self.size_a + b + self.size_b * (last_b.astype(int) + np.isin(ends_b, word_ends))
        texts = "".join(map(self._texts.__getitem__, codes.tolist())).split("\n")[:-1]

        # An id that recurs in a group is taken once, with its number.
        (own_a, times_a), (own_b, times_b) = (np.unique(g * size + ids, return_counts=True) for g, size, ids in ((group_a, self.size_a, a), (group_b, self.size_b, b)))
        group = own_a // self.size_a
        met = _ends(np.bincount(own_b // self.size_b, minlength=len(groups)))
        to_b, to_a = _items(group, met), np.repeat(np.arange(len(own_a)), np.diff(met)[group])
        links = own_a[to_a] % self.size_a * self.size_b + own_b[to_b] % self.size_b
        return Words(stats, texts, _ends(np.bincount(word[group[to_a]], minlength=len(words))), links, times_a[to_a] * times_b[to_b])


@lru_cache(maxsize=1)
def aligner(file_a: str, file_b: str) -> Aligner:
    """The worker's aligner, kept between tasks."""
    return Aligner(file_a, file_b)


class _Index(dict):
    """Numbers words in the order in which they are first looked up."""

    def __missing__(self, word: str) -> int:
        self[word] = at = len(self)
        return at


def _items(rows: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Places of all items of the lists ``rows``, where list ``i`` ends at ``ends[i + 1]`` and starts at ``ends[i]``."""
    starts, sizes = ends[rows], ends[rows + 1] - ends[rows]
    return np.arange(sizes.sum()) + np.repeat(starts - np.cumsum(sizes) + sizes, sizes)


def _ends(sizes: np.ndarray) -> np.ndarray:
    return np.concatenate(([0], np.cumsum(sizes, dtype=np.int64)))


def _sums(values: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Sum of the values of each list."""
    total = np.concatenate((np.zeros_like(values[:1]) if len(values) else np.zeros(1, np.int64), np.cumsum(values)))
    return total[ends[1:]] - total[ends[:-1]]


def _block(own: Aligner, block: int, ids: list[int | None], texts: list[str | None]) -> pa.RecordBatch:
    """All that is known of a block's documents, words and pairs."""
    index = _Index()
    of_doc = [list(map(index.__getitem__, own.words(" " + text))) if text else [] for text in texts]
    words, misspelt = list(index), set()
    aligned = own.align(words)
    if aligned is None:
        misspelt = own.misspelt(words)
        # Documents with such a word have no tokens, so what stands in its place is never counted.
        aligned = own.align([" a" if i in misspelt else word for i, word in enumerate(words)])
    stats, groups, ends, links, uses = aligned
    pairs, at = np.unique(links, return_inverse=True)
    in_docs, docs = np.zeros(len(pairs), np.int64), []
    for doc_id, places in zip(ids, of_doc):
        if misspelt and not misspelt.isdisjoint(places):
            places = []
        digest = sha256(";".join([groups[i] for i in places]).encode()).hexdigest() if places else ""
        places, times = np.unique(np.array(places, np.int64), return_counts=True)
        # A pair counts once in a document, whichever of its words hold it.
        in_docs[at[_items(places, ends)]] += 1
        totals = (stats[places] * times[:, None]).sum(axis=0).tolist()
        docs.append((doc_id, *totals, digest, places.astype(np.int32).tobytes(), times.astype(np.int32).tobytes()))
    a, b = np.divmod(pairs, own.size_b)
    same = own.same[a] == b
    same_docs = np.zeros(own.size_a, np.int64)
    same_docs[a[same]] = in_docs[same]
    # Pairs of the map go by their id of A, the others by their place among those to exchange, counted down from -1.
    codes = np.where(same, a, -np.cumsum(~same))[at]
    arrays = [ends, codes, uses, np.stack((pairs[~same], in_docs[~same]), axis=1), same_docs]
    places = range(0, max(map(len, arrays)), SLICE_ITEMS)
    no_doc, no_slice = [None] * len(places), [None] * len(docs)
    columns = [pa.array([block] * (len(docs) + len(places)), pa.int64())]
    columns += [pa.array([*(d[i] for d in docs), *no_doc], t) for i, t in enumerate(DOC.values())]
    columns.append(pa.array([*no_slice, *places], pa.int64()))
    for items, t in zip(arrays, ARRAYS.values()):
        columns.append(pa.array([*no_slice, *(items[i : i + SLICE_ITEMS].astype(t).tobytes() or None for i in places)], pa.binary()))
    return pa.RecordBatch.from_arrays(columns, names=["block", *DOC, "place", *ARRAYS])


def _aligned_blocks(batches: Iterator[pa.RecordBatch], file_a: str, file_b: str, block_bytes: int) -> Iterator[pa.RecordBatch]:
    own, block, ids, texts, size = aligner(file_a, file_b), TaskContext.get().partitionId() << 32, [], [], 0
    for batch in batches:
        for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
            ids.append(doc_id)
            texts.append(text.as_py())
            size += len(texts[-1] or "") + 64
            if size >= block_bytes:
                yield _block(own, block, ids, texts)
                block, ids, texts, size = block + 1, [], [], 0
    if ids:
        yield _block(own, block, ids, texts)


def _with_counts(own: pa.Table, told: pa.Table, held: np.ndarray, best: np.ndarray) -> pa.Table:
    """A block's documents with what the corpus-wide counts say of their links."""
    is_doc = own["place"].is_null()
    docs, slices = own.filter(is_doc), own.filter(pc.invert(is_doc)).sort_by("place")
    ends, codes, uses = (np.frombuffer(b"".join(x for x in slices[c].to_pylist() if x), ARRAYS[c]) for c in ("ends", "codes", "uses"))
    # Negative codes count from the end of the exchanged pairs.
    order = np.argsort(told["place"].to_numpy())[::-1]
    a = np.concatenate((np.arange(len(held)), told["a"].to_numpy()[order]))[codes]
    n = np.concatenate((held, told["n"].to_numpy()[order]))[codes]
    of_word = np.stack((_sums(uses * (n == best[a]), ends), _sums(uses * n, ends)), axis=1)
    sums = np.zeros((len(docs), 2), np.int64)
    for i, (words, times) in enumerate(zip(docs["words"], docs["times"])):
        places, number = np.frombuffer(words.as_py(), np.int32), np.frombuffer(times.as_py(), np.int32)
        sums[i] = (of_word[places] * number[:, None]).sum(axis=0)
    columns = {c: docs[c] for c in DOC} | {"n_best": pa.array(sums[:, 0]), "count_sum": pa.array(sums[:, 1])}
    names = [c.split()[0] for c in RESULT.split(", ")]
    return pa.table([columns[c] for c in names], names=names)


def align_tokenizers(docs: DataFrame, file_a: str, file_b: str, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """``doc_id, n_a, n_b, n_groups, n_links, n_best, count_sum, groups_sha256`` for every row of ``docs``.

    ``file_a`` is a byte-level file of the ``tokenizers`` library and reads each text with a space
    before it; ``file_b`` is a sentencepiece model, which adds that space itself.  Every token of A is
    linked with every token of B in its group.  The count of an id pair is the number of documents
    that hold it linked; ``count_sum`` adds up the counts of a document's links, and ``n_best`` tells
    how many of them have the highest count of their id of A.  ``groups_sha256`` is taken over the ids
    of all groups, written as ``a1,a2|b1;a3|b2,b3``.

    Names of special tokens in texts are ordinary text.  Null and empty texts, and those that the
    tokens of either side do not spell exactly, have no tokens: zeros and an empty string.  Repeated
    rows count as documents of their own, null ids are kept, and other columns are not read.
    """
    own = aligner(file_a, file_b)
    size_a, size_b = own.size_a, own.size_b

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size_a, np.int64)
        for batch in batches:
            for place, items in zip(*batch.columns):
                counts = np.frombuffer(items.as_py(), ARRAYS["same_docs"])
                total[place.as_py() :][: len(counts)] += counts
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], names=["a", "n"])

    def listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block, place, items in zip(*batch.columns):
                pairs, in_docs = np.frombuffer(items.as_py(), ARRAYS["pairs"]).reshape(-1, 2).T
                columns = [np.full(len(pairs), block.as_py()), place.as_py() + np.arange(len(pairs)), pairs, in_docs]
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names=["block", "place", "pair", "docs"])

    with Workspace(docs.sparkSession, "alignment") as work:
        texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
        blocks = work.keep(texts.mapInArrow(lambda batches: _aligned_blocks(batches, file_a, file_b, block_bytes), BLOCKS))
        held = np.zeros(size_a, np.int64)
        for a, n in blocks.select("place", "same_docs").where("same_docs is not null").mapInArrow(add_up, "a long, n long").groupBy("a").agg(F.sum("n")).collect():
            held[a] = n
        entries = blocks.select("block", "place", "pairs").where("pairs is not null").mapInArrow(listed, "block long, place long, pair long, docs long")
        of_pair = F.sum("docs").over(Window.partitionBy("pair"))
        counted = work.keep(entries.select("block", "place", F.expr(f"pair div {size_b}").alias("a"), of_pair.alias("n")))
        best = held.copy()
        # One row for each id of A at most.
        for a, n in counted.groupBy("a").agg(F.max("n")).collect():
            best[a] = max(best[a], n)
        own_rows = blocks.drop("pairs", "same_docs").groupBy("block")
        rest = own_rows.cogroup(counted.groupBy("block")).applyInArrow(lambda own, told: _with_counts(own, told, held, best), RESULT)
        return persisted(rest, "alignment")
