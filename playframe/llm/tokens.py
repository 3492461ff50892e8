"""Token ids of whole texts, each distinct word encoded once per Python worker."""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Callable, Iterator
from functools import lru_cache
from string import ascii_letters, punctuation

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Known words and their ids take about so many bytes at most.
CACHED_BYTES = 1 << 24
CACHED_MARKS = 10_000
ID_BYTES = 4
#: Texts with about so many bytes are encoded together.
TOGETHER_BYTES = 1 << 22

# An apostrophe can start a piece with letters, such as 's.
_MARKS = punctuation.replace("'", "")
_LETTERS = ascii_letters + "".join(c for c in map(chr, range(0xC0, 0x100)) if c.isalpha())
_LETTERS_AND_MARKS = re.compile(f"( ?)([{_LETTERS}]+)([{re.escape(_MARKS)}]*)")

_SPACES = [c.encode() for c in map(chr, range(0x3001)) if c.isspace()]
_IS_SPACE, _MAY_START_SPACE = np.zeros(256, bool), np.zeros(256, bool)
_IS_SPACE[[c[0] for c in _SPACES if len(c) == 1]] = True
_MAY_START_SPACE[[c[0] for c in _SPACES if len(c) > 1]] = True


class _Words:
    """Ids of words in UTF-8, with the space before them if they have one, each encoded when first seen."""

    def __init__(self, tokenizer):
        self._encode, self._merge = tokenizer.encode, tokenizer.model.tokenize
        self._letters = {lead: _piece_of_letters(tokenizer, lead) for lead in ("", " ")}
        self._marks = lru_cache(CACHED_MARKS)(self._whole)
        self._known = self._ids = pa.array([], pa.large_binary())

    def ids(self, words: pa.LargeBinaryArray) -> pa.LargeBinaryArray:
        """Ids of each word."""
        # Known words come first and are distinct, so they keep their places and new ones follow.
        seen, n = pa.concat_arrays([self._known, words]).dictionary_encode(), len(self._known)
        new = pa.array([self._new(word.decode()) for word in seen.dictionary[n:].to_pylist()], pa.large_binary())
        self._known, self._ids, places = seen.dictionary, pa.concat_arrays([self._ids, new]), seen.indices[n:]
        found = self._ids.take(places)
        if self._known.nbytes + self._ids.nbytes > CACHED_BYTES:
            last = places.unique()
            self._known, self._ids = self._known.take(last), self._ids.take(last)
        return found

    def _whole(self, word: str) -> bytes:
        return _bytes_of(self._encode(word, add_special_tokens=False).ids)

    def _new(self, word: str) -> bytes:
        """Words of Latin letters, with punctuation after them or not, need the merge rules alone."""
        plain = _LETTERS_AND_MARKS.fullmatch(word)
        piece = plain and self._letters[plain[1]]
        if not piece:
            return self._whole(word)
        ids = _bytes_of([t.id for t in self._merge(piece(plain[2]))])
        return ids + self._marks(plain[3]) if plain[3] else ids


def _bytes_of(ids: list[int]) -> bytes:
    return array("I", ids).tobytes()


def _piece_of_letters(tokenizer, lead: str) -> Callable[[str], str] | None:
    """What the merge rules see of Latin letters after ``lead``, or None if it takes a whole encoding to know.

    Tried on all letters at once: they must stay one piece, made of what each letter
    gives alone, and each punctuation mark after them must start a new piece.
    """
    if tokenizer.pre_tokenizer is None or not all(t.special for t in tokenizer.get_added_tokens_decoder().values()):
        return None

    def pieces(text: str) -> list[str]:
        normal = tokenizer.normalizer.normalize_str(text) if tokenizer.normalizer else text
        return [piece for piece, _ in tokenizer.pre_tokenizer.pre_tokenize_str(normal)]

    whole = pieces(lead + _LETTERS)
    if len(whole) != 1 or any(pieces(lead + _LETTERS + mark) != [*whole, mark] for mark in _MARKS):
        return None
    seen = {ord(letter): "".join(pieces(letter)) for letter in _LETTERS}
    letters = _LETTERS.translate(seen)
    before = whole[0].removesuffix(letters)
    return (lambda word: before + word.translate(seen)) if whole[0] == before + letters else None


def _white_space(data: np.ndarray) -> np.ndarray:
    """Whether each byte of UTF-8 text belongs to white space."""
    found = _IS_SPACE[data]
    starts = np.flatnonzero(_MAY_START_SPACE[data])
    for c in (c for c in _SPACES if len(c) > 1 and len(starts)):
        own = starts[starts <= len(data) - len(c)]
        for k, byte in enumerate(c):
            own = own[data[own + k] == byte]
        for k in range(len(c)):
            found[own + k] = True
    return found


def _word_starts(data: np.ndarray) -> np.ndarray:
    """Where words start: at each space that follows a word, and around each line end between two words."""
    space = np.concatenate((_white_space(data), [False]))
    at = np.flatnonzero(space[:-1])
    what, follows = data[at], ~space[at - 1]
    lines = at[(what == ord("\n")) & follows & ~space[at + 1]]
    return np.concatenate((at[(what == ord(" ")) & follows], lines, lines + 1))


class WordEncoder:
    """Encodes texts with a tokenizer file of the ``tokenizers`` library.

    Tokenizers that split texts at white space before they merge characters give a
    word the same ids wherever it stands.  Texts are therefore cut at single line ends and at each
    space that follows a word, and only words that the cache lacks go through the tokenizer.
    The names of special tokens inside a text are ordinary text, or with ``special_names``
    those tokens, as in the library's plain call.
    """

    def __init__(self, path: str, special_names: bool = False):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_file(path)
        tokenizer.encode_special_tokens = True
        self._names = [t.content for t in tokenizer.get_added_tokens_decoder().values() if t.special] if special_names else []
        self._plain = Tokenizer.from_file(path) if self._names else None
        self._words = _Words(tokenizer)

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """Ids of each text as unsigned 32-bit integers in the machine's (little-endian) order; a null text has none."""
        # A name cuts the text wherever it stands, so its neighbours cannot come from the cache.
        named = {i: text for i, text in enumerate(texts) if text and any(name in text for name in self._names)}
        raw = [b"" if i in named else (text or "").encode() for i, text in enumerate(texts)]
        ends, joined = np.cumsum([0, *map(len, raw)]), b"".join(raw)
        cut = np.zeros(len(joined) + 1, bool)
        cut[_word_starts(np.frombuffer(joined, np.uint8))] = True
        cut[ends] = True
        bounds = np.flatnonzero(cut)
        words = pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, [None, pa.py_buffer(bounds), pa.py_buffer(joined)])
        _, offsets, ids = self._words.ids(words).buffers()
        places = np.frombuffer(offsets, np.int64)[np.searchsorted(bounds, ends)].tolist()
        encoded = [ids[low:high].to_pybytes() for low, high in zip(places, places[1:])]
        for i, text in named.items():
            encoded[i] = _bytes_of(self._plain.encode(text, add_special_tokens=False).ids)
        return encoded


def text_slices(batch: pa.RecordBatch, column: int) -> Iterator[pa.RecordBatch]:
    """The batch in slices whose texts are worth encoding together and fit into memory."""
    if batch.num_rows:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False).astype(np.int64)
        cuts = np.flatnonzero(np.diff(np.cumsum(sizes) // TOGETHER_BYTES)) + 1
        for low, high in zip([0, *cuts.tolist()], [*cuts.tolist(), batch.num_rows]):
            yield batch.slice(low, high - low)


@lru_cache(maxsize=2)
def word_encoder(path: str, special_names: bool = False) -> WordEncoder:
    """The worker's encoder of one tokenizer file, kept between tasks."""
    return WordEncoder(path, special_names)
