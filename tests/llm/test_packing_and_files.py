"""Packed sequences and token files against plain encoding; all texts are made up for the tests."""

import os
import zlib

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from playframe.llm import packing, token_files, tokens
from playframe.llm.tokens import WordEncoder

TEXTS = [None, "", " ", "one two  three\n four \n\nfive", "it's  twenty-five %%% ***", "naïve ÉTÉ übung\t日本語 text ", "a" * 3000, "word " * 2500, "one", "one", "<|endoftext|> x"]
SCHEMA = "text string, doc_id long, ids string, part int"


def file(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def documents(spark):
    rows = [(t, i, "clash", 9) for i, t in enumerate(TEXTS)]
    return spark.createDataFrame([*rows, rows[3], ("no id", None, "clash", 9)], SCHEMA).repartition(3)


def plain_ids(name, text, end):
    tokenizer = Tokenizer.from_file(file(name))
    tokenizer.encode_special_tokens = True
    return [*tokenizer.encode(text or "", add_special_tokens=False).ids, end]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_cached_words_give_the_tokenizers_ids(name):
    tokenizer = Tokenizer.from_file(file(name))
    tokenizer.encode_special_tokens = True
    for got, text in zip(WordEncoder(file(name)).encode(TEXTS), TEXTS):
        assert np.frombuffer(got, "<u4").tolist() == tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_names_of_special_tokens_can_give_those_tokens(spark, name):
    texts = [*TEXTS, "see <|endoftext|> here", "a<|endoftext|>b  c\n<|endoftext|>"]
    tokenizer = Tokenizer.from_file(file(name))
    wanted = [tokenizer.encode(t or "", add_special_tokens=False).ids for t in texts]
    assert tokenizer.token_to_id("<|endoftext|>") in wanted[-2]
    assert [np.frombuffer(x, "<u4").tolist() for x in WordEncoder(file(name), special_names=True).encode(texts)] == wanted
    docs = spark.createDataFrame([(0, texts[-2])], "doc_id long, text string")
    crc = zlib.crc32(np.array([*wanted[-2], 2], "<u4").tobytes())
    assert packing.pack(docs, file(name), end_id=2, special_names=True).first()["ids_crc32"] == crc
    assert token_files.round_trip(docs, file(name), 2, special_names=True).first()["ids_crc32"] == crc


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_letters_and_marks_give_the_tokenizers_ids(name):
    # Made-up words: accents, capitals, decomposed letters, marks and contractions.
    words = ["Straße,", "ÉOUÇ.!!", "it's", "don't.", "e\u0301te\u0301,", "\u00ff&&&", "x_y", "Ünï(a)", "a\u00d7b", "ß", "wh'llé?"]
    text = " ".join(words + [w + v for w in words for v in words])
    tokenizer = Tokenizer.from_file(file(name))
    assert np.frombuffer(WordEncoder(file(name)).encode([text])[0], "<u4").tolist() == tokenizer.encode(text, add_special_tokens=False).ids


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_each_word_is_encoded_once_also_in_texts_with_blank_lines(name, monkeypatch):
    words, encoded, new = [f"w{i}x" for i in range(30)], [], tokens._Words._new
    text = "\n".join(f"{a} {b}" for a in words for b in words) + "\n\nend"
    monkeypatch.setattr(tokens._Words, "_new", lambda self, word: encoded.append(word) or new(self, word))
    ids = WordEncoder(file(name)).encode([text, text])
    assert [np.frombuffer(x, "<u4").tolist() for x in ids] == [plain_ids(name, text, 0)[:-1]] * 2
    assert len(encoded) <= 2 * len(words) + 2


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_forgotten_words_get_the_same_ids_again(name, monkeypatch):
    monkeypatch.setattr(tokens, "CACHED_BYTES", 100)
    encoder = WordEncoder(file(name))
    for text in [*TEXTS, *TEXTS[::-1], "\u00a0 a\u3000 b \u2003\nc\n\u2028d\x1c e\né à\n“f”"]:
        assert np.frombuffer(encoder.encode([text])[0], "<u4").tolist() == plain_ids(name, text, 0)[:-1]


def test_text_slices_hold_every_row_once(monkeypatch):
    monkeypatch.setattr(tokens, "TOGETHER_BYTES", 10)
    texts = ["a" * 25, None, "", "bcd", "é" * 4, "e", None, "f" * 11]
    batch = pa.RecordBatch.from_arrays([pa.array(range(8)), pa.array(texts)], names=["doc_id", "text"])
    slices = [s.column(1).to_pylist() for s in tokens.text_slices(batch, 1)]
    assert sum(slices, []) == texts and [len(s) for s in slices] == [4, 3, 1]
    assert all(sum(len((t or "").encode()) for t in s[1:]) <= 10 for s in slices)
    assert list(tokens.text_slices(batch.slice(0, 0), 1)) == []


def test_pieces_cover_every_id_once_and_fill_all_sequences(spark):
    pieces = packing.pack(documents(spark), file("byte_bpe_50k.json"), length=64).collect()
    total = sum(p["length"] for p in pieces)
    places = sorted((p["sequence_id"], p["offset"], p["length"]) for p in pieces)
    assert [s * 64 + o for s, o, _ in places] == np.cumsum([0, *(n for *_, n in places)])[:-1].tolist()
    assert all(o + n <= 64 for _, o, n in places) and places[-1][0] == (total - 1) // 64
    for doc_id in [*range(len(TEXTS)), None]:
        own = sorted((p["start"], bytes(p["ids"]), p["ids_crc32"], p["doc_tokens"]) for p in pieces if p["doc_id"] == doc_id)
        ids = plain_ids("byte_bpe_50k.json", "no id" if doc_id is None else TEXTS[doc_id], 0)
        copies = 2 if doc_id == 3 else 1
        assert sum(len(x[1]) // 4 for x in own) == copies * len(ids)
        assert all(x[1] == np.array(ids, "<u4")[x[0] : x[0] + len(x[1]) // 4].tobytes() and x[2] == zlib.crc32(x[1]) and x[3] == len(ids) for x in own)


def test_sequences_hold_their_pieces_in_order(spark):
    rows = packing.sequences(packing.pack(documents(spark), file("byte_bpe_50k.json"), length=128)).collect()
    sizes = [len(r["ids"]) // 4 for r in sorted(rows, key=lambda r: r["sequence_id"])]
    assert set(sizes[:-1]) == {128} and 0 < sizes[-1] <= 128
    assert all(sum(b["length"] for b in r["boundaries"]) * 4 == len(r["ids"]) for r in rows)


def test_empty_tables(spark):
    docs = documents(spark).limit(0)
    assert packing.pack(docs, file("byte_bpe_50k.json")).count() == 0
    assert token_files.round_trip(docs, file("word_bpe_49k.json"), 2).count() == 0


def test_token_files_give_back_every_document(spark, scratch):
    token_files.write_token_files(documents(spark), file("word_bpe_49k.json"), 2, scratch)
    rows = token_files.read_token_files(spark, scratch).collect()
    assert len(rows) == len(TEXTS) + 2
    before = 0
    for r in sorted(rows, key=lambda r: r["start"]):
        ids = plain_ids("word_bpe_49k.json", "no id" if r["doc_id"] is None else TEXTS[r["doc_id"]], 2)
        assert (r["start"], r["n_tokens"], bytes(r["ids"])) == (before, len(ids), np.array(ids, "<u4").tobytes())
        before += len(ids)
    order = [-1 if r["doc_id"] is None else r["doc_id"] for r in sorted(rows, key=lambda r: r["start"])]
    assert order == sorted(order)


def test_dictionary_samples_come_from_whole_texts(spark):
    docs = spark.createDataFrame([(i, "early " * 1000 + "late " * 9000) for i in range(20)] + [(20, "short"), (21, None)], "doc_id long, text string")
    samples = token_files._sample(docs, file("word_bpe_49k.json"), 2, False)
    late = np.array(plain_ids("word_bpe_49k.json", " late", 2)[:-1], "<u4").tobytes()
    assert len(samples) == 22 and sum(late in s for s in samples) > 10


def test_one_document_opens_alone_and_needs_the_right_dictionary(spark, scratch):
    listed = token_files.write_token_files(documents(spark), file("word_bpe_49k.json"), 2, scratch).collect()
    with open(f"{scratch}/dictionary", "rb") as f:
        dictionary = f.read()
    found = [ids for r in listed for ids in token_files.TokenFile(r["path"], dictionary).find(3)]
    assert found == [np.array(plain_ids("word_bpe_49k.json", TEXTS[3], 2), "<u4").tobytes()] * 2
    with pytest.raises(ValueError):
        token_files.TokenFile(listed[0]["path"], b"another")
