"""Benchmark leaks, quality scores and pseudonyms; all texts, labels and personal data are made up for the tests."""

import random
import re
from datetime import date

import numpy as np
import pytest

from playframe.llm import decontamination, pseudonyms, quality

KEY = "made-up key"


def words(draw, n, letters="abcdefgh"):
    return ["".join(draw.choices(letters, k=draw.randint(2, 6))) for _ in range(n)]


def test_leaks_are_found_with_a_fifth_of_the_words_changed(spark):
    draw = random.Random(4)
    items = [words(draw, n) for n in (15, 20, 40, 90)]
    texts, wanted = [None, "", " ".join(words(draw, 5000)), " ".join(items[3][:12])], set()
    for k, item in enumerate(items):
        for _ in range(15):
            passage = list(item)
            for at in draw.sample(range(len(item)), len(item) // 5):
                passage[at] = "changed"
            wanted.add((len(texts), k))
            texts.append(" ".join([*words(draw, 30), *(w.upper() + "," for w in passage), *words(draw, 30)]))
    wanted |= {(len(texts), 3), (len(texts) + 1, 2)}
    texts += [" ".join([*words(draw, 9), *items[3][20:60], "end"]), " ".join(items[2])]
    docs = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)], "doc_id long, text string, item_id string")
    benchmark = spark.createDataFrame([*((k, " ".join(i)) for k, i in enumerate(items)), (0, " ".join(items[0])), (7, None), (8, ""), (9, "too short"), (None, "x")], "item_id long, text string")
    rows = decontamination.find_leaks(docs, benchmark).collect()
    assert {(r["doc_id"], r["item_id"]) for r in rows} == wanted and len(rows) == len(wanted)
    clean = decontamination.without_leaks(docs, benchmark)
    assert clean.columns == docs.columns and {r["doc_id"] for r in clean.collect()} == {0, 1, 2, 3}
    assert decontamination.find_leaks(docs, benchmark.limit(0)).count() == 0 and decontamination.without_leaks(docs.limit(0), benchmark).count() == 0


def test_short_items_and_items_without_an_id_are_found(spark):
    texts = ["So, who won the cup?", "who won that cup", "yes", "one two three four five six seven eight", "zero one two three four five six seven", "a b c d e f g h i j k", None]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    benchmark = spark.createDataFrame([(1, "Who won the cup"), (2, "Yes!"), (3, texts[3]), (None, texts[5]), (None, "..."), (4, "")], "item_id long, text string")
    assert {tuple(r)[:2] for r in decontamination.find_leaks(docs, benchmark).collect()} == {(0, 1), (2, 2), (3, 3), (5, None)}
    assert {r["doc_id"] for r in decontamination.without_leaks(docs, benchmark).collect()} == {1, 4, 6}


@pytest.mark.parametrize("n", range(9, 20))
def test_every_way_to_change_a_fifth_of_the_words_is_found(n):
    from itertools import combinations

    item = [f"w{i}" for i in range(n)]
    index = decontamination.PassageIndex([(1, " ".join(item))])
    for changed in combinations(range(n), n // 5):
        assert index.leaks(" ".join("changed" if i in changed else w for i, w in enumerate(item)))


def test_seeds_hit_every_way_to_change_three_of_fifteen_words():
    from itertools import combinations

    for changed in combinations(range(15), 3):
        assert any(all(p + o not in changed for o in seed) for seed in decontamination.SEEDS for p in range(15 - seed[-1]))


def plain_leaks(items, text):
    """The best place of each item, from a word-by-word comparison at every place."""
    doc, found = text.split(), []
    for item_id, item in items:
        item, best = item.split(), None
        n = len(item)
        for start in range(1 - n, len(doc)):
            low, high = max(0, -start), min(n, len(doc) - start)
            equal = [item[i] == doc[start + i] for i in range(low, high)]
            share, first = sum(equal) / n, start + low
            if share < 0.8 and n > 30 and high - low >= 30:
                share, first = max(((sum(equal[i : i + 30]) / 30, -i) for i in range(high - low - 29)))
                first = start + low - first
            if share >= (0.8 if n >= 9 else 1):
                best = max(best or (0, 0), (share, -first))
        if best:
            found.append((item_id, -best[1], best[0]))
    return found


@pytest.mark.parametrize("at_once", [1 << 20, 50])
def test_leaks_equal_a_comparison_at_every_place(monkeypatch, at_once):
    monkeypatch.setattr(decontamination, "HITS_AT_ONCE", at_once)
    draw = random.Random(12)
    for letters in ("ab", "abc", "abcdefghijkl"):
        text = lambda n: " ".join(draw.choice((draw.choices(letters, k=n), [draw.choice(letters)] * n, list(letters * n)[:n])))
        for _ in range(25):
            items = [(k, text(draw.choice((3, 8, 9, 10, 14, 33, 45)))) for k in range(5)]
            doc = " ".join([text(draw.randint(1, 60)), *(draw.choice(items)[1] for _ in range(2)), text(draw.randint(1, 60))])
            got = [(i, first, pytest.approx(share)) for i, first, _, _, share in decontamination.PassageIndex(items).leaks(doc)]
            assert plain_leaks(items, doc) == got


def test_a_long_text_of_one_word_needs_little_memory():
    import tracemalloc

    items = [(k, "again " * (20 + k) + ("end" if k % 2 else "")) for k in range(100)]
    index = decontamination.PassageIndex(items)
    tracemalloc.start()
    assert len(index.leaks("again " * 170_000)) == 100
    assert tracemalloc.get_traced_memory()[1] < 300e6
    tracemalloc.stop()


def test_quality_is_learned_from_passages_and_ranks_held_out_documents(spark):
    draw = random.Random(8)
    rows, labels = [], []
    for i in range(400):
        text, poor = words(draw, draw.choice((30, 400, 1500))), i % 4 == 0
        if poor:
            at = draw.randrange(len(text))
            text[at:at] = [w + draw.choice(("%%%", "***")) for w in words(draw, 100)]
        rows.append((i, " ".join(text), "clash", 1))
        labels.append((i, 1 - int(poor)))
    docs = spark.createDataFrame([*rows, (1000, None, "clash", 1), (None, "", "clash", 1)], "doc_id long, text string, score string, label int")
    known = spark.createDataFrame([*labels, (5, None), (3000, 1)], "doc_id long, quality int")
    got = quality.score_quality(docs, known).collect()
    assert len(got) == 402 and all(0 <= r["score"] <= 1 and r["predicted"] == int(r["score"] >= 0.5) for r in got)
    held = [r for r in got if r["held_out"]]
    assert {r["doc_id"] for r in held} == {i for i in [*range(400), 1000] if __import__("zlib").crc32(str(i).encode()) % 3 == 1}
    right = [r["predicted"] == dict(labels)[r["doc_id"]] for r in held if r["doc_id"] < 400]
    assert np.mean(right) > 0.9
    assert quality.accepted(docs, known).columns == docs.columns


def test_attention_gradients_equal_numeric_ones():
    draw = np.random.default_rng(3)
    model = quality.PassageAttention()
    model.p = {k: draw.standard_normal(np.shape(v)) / 4 for k, v in model.p.items()}
    x, bag = np.abs(draw.standard_normal((7, quality.FEATURES + 1))) / 30, np.array([0, 0, 0, 1, 2, 2, 2])
    y, weight = np.array([1.0, 0.0, 0.0]), np.array([1.0, 0.5, 2.0])

    def loss():
        h, total = model.encode(x), 0.0
        for k in range(3):
            own = h[bag == k]
            a = np.exp((np.tanh(own @ model.p["V"]) / (1 + np.exp(-own @ model.p["U"]))) @ model.p["w"])
            p = 1 / (1 + np.exp(-(a @ own / a.sum() @ model.p["c"] + model.p["b"])))
            total -= weight[k] * np.log(p if y[k] else 1 - p) / 3
        return total

    for name, gradient in model._gradients(x, bag, y, weight).items():
        values = np.atleast_1d(model.p[name])
        at = tuple(draw.integers(0, n) for n in values.shape)
        sides = []
        for step in (1e-5, -1e-5):
            moved = values.copy()
            moved[at] += step
            model.p[name] = moved if np.ndim(gradient) else moved[0]
            sides.append(loss())
        model.p[name] = values if np.ndim(gradient) else values[0]
        assert (sides[0] - sides[1]) / 2e-5 == pytest.approx(np.atleast_1d(gradient)[at], rel=1e-3, abs=1e-7)


def test_training_takes_passages_from_all_parts_of_a_long_text():
    text = "".join(chr(97 + k % 26) * quality.PASSAGE_BYTES for k in range(5000))
    every = np.concatenate(list(quality.passage_features(text)))
    assert len(every) == 5000
    assert np.array_equal(quality.training_features(text), every[::40])
    assert len(quality.training_features(None)) == 1 and len(quality.training_features("x" * 65_536)) == 128


def test_quality_without_both_labels_gives_their_share(spark):
    docs = spark.createDataFrame([(1, "a b c"), (2, None)], "doc_id long, text string")
    none = spark.createDataFrame([], "doc_id long, quality int")
    assert {r["score"] for r in quality.score_quality(docs, none).collect()} == {0.5}
    assert quality.score_quality(docs.limit(0), none).count() == 0


def luhn(number):
    digits = [int(c) for c in re.sub(r"\D", "", number)][::-1]
    return (sum(digits[::2]) + sum(sum(divmod(2 * d, 10)) for d in digits[1::2])) % 10 == 0


@pytest.fixture(scope="module")
def replaced(spark):
    def replace(*texts):
        df = spark.createDataFrame([(t, i) for i, t in enumerate(texts)], "text string, doc_id long")
        out = pseudonyms.pseudonymized(df, spark.createDataFrame([(KEY,)], "key string"))
        assert out.columns == df.columns
        return [r["text"] for r in out.orderBy("doc_id").collect()]

    return replace


def test_pseudonyms_keep_format_and_validity(replaced):
    values = ["4111 1111 1111 1111", "4111111111111111", "2021-02-28", "31.12.1999", "02/29/2000", "+1 (017) 555-7713", "017-555-7713", "192.168.0.1", "078-05-1120", "jo.Ann99@mail7.example.com", "a@b.org"]
    got = replaced(*(f"See {v}, then {v}." for v in values))
    for value, text in zip(values, got):
        new = re.fullmatch(r"See (.+), then (.+)\.", text)
        assert new[1] == new[2] != value
        shape = lambda s: re.sub("[a-z]", "x", re.sub("[A-Z]", "X", re.sub("[0-9]", "9", s)))
        assert shape(new[1].partition("@")[0]) == shape(value.partition("@")[0]) or "." in value
        assert new[1].partition("@")[2] == value.partition("@")[2]
    first = [re.match(r"See (.+), then", t)[1] for t in got]
    assert luhn(first[0]) and first[0].replace(" ", "") == first[1]
    assert date.fromisoformat(first[2]).year // 100 == 20 and first[3][-4:-2] == "19"
    assert first[5][-13:] == f"({first[6][:3]}) {first[6][4:]}"[-13:] and first[5].startswith("+1 (")
    assert all(0 <= int(x) <= 255 for x in first[7].split("."))


def test_numbers_beside_personal_data_do_not_hide_it(replaced):
    # Made up for the test: the usual trial card numbers, and dates, phone and social security numbers of nobody.
    cards = ["4111111111111111", "4111 1111 1111 1111", "5500-0000-0000-0004", "3782 822463 10005"]
    beside = ["{} 12/26", "{} 123", "{}-123", "{} 1226", "{} 12/26 123", "pay 2 {}", "pay 100 {} now", "12/2026 {}", "2026 {} 7", "{} 2021x", "123 456 {}"]
    alone = dict(zip(cards, replaced(*cards)))
    assert all(luhn(new) and new != card for card, new in alone.items())
    assert replaced(*(b.format(c) for c in cards for b in beside)) == [b.format(alone[c]) for c in cards for b in beside]
    assert replaced(" ".join(cards)) == [" ".join(alone.values())]
    values = ["2021-02-28", "555-123-4567", "078-05-1120"]
    assert replaced(*(f"order 12345 {v}" for v in values)) == [f"order 12345 {v}" for v in replaced(*values)]
    assert replaced("at 2021-02-28T10:00:00Z") == [f"at {replaced('2021-02-28')[0]}T10:00:00Z"]


def test_texts_without_valid_personal_data_stay(replaced):
    texts = [None, "", "no data", "4111 1111 1111 1112", "2021-02-30 or 99.99.9999", "300.1.1.1", "version 1.2.3", "x" * 5000 + " 12", "12345", 'token = "04dbebab91ab85687d33eeaaf9ac699e1188f962"']
    assert replaced(*texts) == texts


def test_pseudonyms_of_different_values_differ(replaced):
    days = [date.fromordinal(date(1999, 12, 1).toordinal() + i).isoformat() for i in range(200)]
    phones = [f"555-{i:03d}-0000" for i in range(200)]
    got = replaced(" ; ".join(days), " ; ".join(phones))
    assert [len(set(t.split(" ; "))) for t in got] == [200, 200]
