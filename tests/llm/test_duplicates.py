"""Near duplicates and repeated strings against brute force; all texts and vectors are made up for the tests."""

import hashlib
import random
import re
from collections import Counter

import numpy as np
import xxhash

from playframe.llm import repeats, simhash, vectors
from playframe.llm.components import connected_components


def groups(n, linked):
    """Smallest index that each of n items reaches over links."""
    low = list(range(n))
    changed = True
    while changed:
        changed = False
        for i, j in linked:
            m = min(low[i], low[j])
            changed |= low[i] != m or low[j] != m
            low[i] = low[j] = m
    return low


def plain_fingerprint(text, words=3):
    found = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if not found:
        return 0
    shingles = [" ".join(found[i : i + words]) for i in range(max(1, len(found) - words + 1))]
    h = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(x >> b & 1 for x in h) > len(h))


def made_up_texts():
    draw = random.Random(5)
    word = lambda: "".join(draw.choices("abcdeéß", k=draw.randint(1, 6)))
    texts = [None, "", " \t\n", "One", "one", "two words", "É É\x0bé", "same again and again " * 400]
    for _ in range(12):
        base = [word() for _ in range(draw.choice((40, 300)))]
        texts += [" ".join(base)] * 2
        for _ in range(6):
            copy = list(base)
            copy[draw.randrange(len(copy))] = word()
            texts.append("  ".join(copy))
    return texts


def test_simhash_groups_equal_all_pairs(spark):
    texts = made_up_texts()
    prints = [plain_fingerprint(t) for t in texts]
    linked = [(i, j) for i in range(len(texts)) for j in range(i) if (prints[i] ^ prints[j]).bit_count() <= 3]
    docs = spark.createDataFrame([(i, t, "clash", 1) for i, t in enumerate(texts)], "doc_id long, text string, component string, print int")
    got = {r["doc_id"]: (r["fingerprint"], r["component_id"]) for r in simhash.simhash_groups(docs).collect()}
    assert got == {i: (f"{p:016x}", g) for i, (p, g) in enumerate(zip(prints, groups(len(texts), linked)))}
    kept = simhash.first_of_each_group(docs.unionByName(docs.limit(5)))
    assert kept.columns == docs.columns
    assert sorted(r["doc_id"] for r in kept.collect()) == sorted({g for _, g in got.values()})


def test_links_between_fingerprints_miss_none_in_large_groups(spark, monkeypatch):
    monkeypatch.setattr(simhash, "BLOCK", 16)
    draw = random.Random(1)
    prints = set()
    for _ in range(6):
        base = draw.getrandbits(64)
        prints |= {base ^ sum(1 << b for b in draw.sample(range(64), draw.randint(0, 5))) for _ in range(60)}
    prints = sorted(p - (1 << 64) if p >> 63 else p for p in prints)
    close = lambda a, b: ((a ^ b) & (1 << 64) - 1).bit_count() <= 3
    wanted = groups(len(prints), [(i, j) for i in range(len(prints)) for j in range(i) if close(prints[i], prints[j])])
    links = simhash.links_between(spark.createDataFrame([(p,) for p in prints], "print long"), 3)
    got = {r["node"]: r["component"] for r in connected_components(links, "test").collect()}
    assert [got.get(p, p) for p in prints] == [prints[g] for g in wanted]


def test_components_of_a_long_chain_and_no_links(spark):
    order = random.Random(2).sample(range(300), 300)
    chain = spark.createDataFrame([*zip(order[:-1], order[1:]), (500, 501), (7, 7)], "a long, b long")
    assert {(r["node"], r["component"]) for r in connected_components(chain, "test").collect()} == {*((i, 0) for i in range(300)), (500, 500), (501, 500)}
    assert connected_components(chain.limit(0), "test").count() == 0


def test_vector_links_equal_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(vectors, "BLOCK", 8)
    draw = np.random.default_rng(3)
    rows = []
    for _ in range(8):
        base = draw.standard_normal(24)
        rows += [(base + draw.standard_normal(24) * s).astype(np.float32).tolist() for s in (0, 0, 0.05, 0.1, 0.12, 0.15, 0.2)]
    rows = [(v, k % 2) for k, v in enumerate(rows)] + [(rows[0], 0)] * 20 + [([x * 3 for x in rows[0]], 0)]
    odd = [(None, 0), ([], 0), ([0.0] * 24, 0), ([0.0] * 24, 0), ([None] + [1.0] * 23, 0), ([float("nan")] * 24, 0), ([float("inf")] * 24, 0), (rows[0][0], None), ([1.0, 2.0], 0), ([2.0, 4.0], 0)]
    rows += odd
    table = spark.createDataFrame([(i, v, y, "clash", "clash") for i, (v, y) in enumerate(rows)], "vec_id long, embedding array<float>, label int, copies string, rep string")
    good = lambda v, y: v and y is not None and None not in v and np.isfinite(v).all() and any(v)

    def alike(i, j):
        (a, y), (b, z) = rows[i], rows[j]
        if not (good(a, y) and good(b, z) and y == z and len(a) == len(b)):
            return False
        a, b = np.float64(np.float32(a)), np.float64(np.float32(b))
        return a @ b / np.sqrt(a @ a) / np.sqrt(b @ b) >= 0.98

    linked = [(i, j) for i in range(len(rows)) for j in range(i) if alike(i, j)]
    count = [sum(i in p for p in linked) for i in range(len(rows))]
    low = groups(len(rows), linked)
    got = {r["vec_id"]: (r["n_links"], r["component_id"], r["kept"]) for r in vectors.near_vectors(table).collect()}
    assert got == {i: (count[i], low[i], low[i] == i) for i in range(len(rows))}


def test_different_vectors_with_one_id(spark):
    draw = np.random.default_rng(4)
    near = [(b + draw.standard_normal(24) * 0.05).tolist() for b in draw.standard_normal((12, 24)) for _ in range(4)]
    rows = [(i % 9, v, 0) for i, v in enumerate([*near, near[0], near[5]])]
    units = np.array([v for _, v, _ in rows])
    units /= np.linalg.norm(units, axis=1)[:, None]
    linked = [(i, j) for i, j in np.argwhere(units @ units.T >= 0.98).tolist() if i > j]
    group = groups(len(rows), linked)
    low = {g: min(rows[i][0] for i in range(len(rows)) if group[i] == g) for g in group}
    wanted = Counter((rows[i][0], sum(i in p for p in linked), low[group[i]]) for i in range(len(rows)))
    got = vectors.near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")).collect()
    assert Counter((r["vec_id"], r["n_links"], r["component_id"]) for r in got) == wanted


def plain_removal(texts, length):
    raw, seen = [(t or "").encode() for t in texts], {}
    for d, t in enumerate(raw):
        for i in range(len(t) - length + 1):
            seen.setdefault(t[i : i + length], []).append((d, i))
    gone = [bytearray(len(t)) for t in raw]
    for places in seen.values():
        for d, i in places if len(places) > 1 else ():
            gone[d][i : i + length] = b"\1" * length
    return [(len(t), bytes(b for b, g in zip(t, m) if not g), len(re.findall(b"\1+", bytes(m)))) for t, m in zip(raw, gone)]


def test_repeated_strings_equal_a_table_of_all_windows(spark):
    draw = random.Random(9)
    word = lambda: "".join(draw.choices("abcdefghijé", k=draw.randint(1, 8)))
    text = lambda n: " ".join(word() for _ in range(n))
    passages = [text(n) for n in (20, 90, 95, 140, 400)]
    for length in (48, 400):
        texts = [None, "", "short", "x" * (length - 1), "x" * length, "x" * (length + 1), "Shti " * 400, "Shti " * 90 + text(50), passages[3], passages[3]]
        for _ in range(60):
            parts = [text(draw.randint(0, 60))]
            for _ in range(draw.randint(0, 3)):
                p = draw.choice(passages)
                a = draw.randrange(len(p))
                parts += [p[a : draw.randint(a, len(p))] if draw.random() < 0.5 else p, text(draw.randint(0, 40))]
            texts.append(draw.choice(("", " ")).join(parts))
        docs = spark.createDataFrame([(i, t, "clash", 1) for i, t in enumerate(texts)], "doc_id long, text string, spans string, kept int").repartition(3)
        got = {r["doc_id"]: (r["n_bytes"], bytes(r["kept"]), len(r["removed"])) for r in repeats.remove_repeats(docs, length).collect()}
        assert got == dict(enumerate(plain_removal(texts, length)))


def test_repeated_rows_repeat_each_other(spark):
    text = hashlib.sha512(b"made up").hexdigest() * 5
    docs = spark.createDataFrame([(1, text), (1, text), (None, "a" + text[::-1]), (1, "b" * 10)], "doc_id long, text string")
    got = sorted((r["n_bytes"], len(r["kept"])) for r in repeats.remove_repeats(docs, 400).collect())
    assert got == [(10, 10), (640, 0), (640, 0), (641, len(plain_removal(["a" + text[::-1]], 400)[0][1]))]
    assert repeats.remove_repeats(docs.limit(0), 400).count() == 0


def test_repeats_in_texts_longer_than_a_segment(spark):
    draw = random.Random(4)
    text = lambda n: "".join(draw.choices("abcdefgh ", k=n))
    passage, long = text(900), text(repeats.SEGMENT - 500)
    texts = [long + passage + text(2000) + passage[:450], text(70) + passage + text(30), text(300) + passage[100:499], long[-700:] + text(9)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r["doc_id"]: (r["n_bytes"], bytes(r["kept"]), len(r["removed"])) for r in repeats.remove_repeats(docs, 400).collect()}
    assert got == dict(enumerate(plain_removal(texts, 400)))


def test_a_passage_between_differing_words_is_listed_once_a_block():
    draw = random.Random(6)
    text = lambda n: "".join(draw.choices("abcdefgh ", k=n)).encode()
    passage = text(900)
    texts = [text(500) + passage + text(500) for _ in range(200)]
    digits, bundles = repeats._first_pass(0, texts, 400, 1)
    inner = len(next(repeats._suffixes([passage], 400)).low)
    own = sum(len(s.low) for s in repeats._suffixes(texts, 400))
    assert len(digits["keys"][0].as_py()) // 8 <= own - 199 * (inner - 2)


def test_signs_of_linked_vectors_differ_in_few_places():
    rng = np.random.default_rng(8)
    a = rng.standard_normal((3000, 48))
    a /= np.linalg.norm(a, axis=1)[:, None]
    side = rng.standard_normal(a.shape)
    side -= (side * a).sum(axis=1)[:, None] * a
    side /= np.linalg.norm(side, axis=1)[:, None]
    b = 0.98 * a + np.sqrt(1 - 0.98**2) * side
    differing = np.bitwise_count(vectors.sign_codes(a) ^ vectors.sign_codes(b)).sum(axis=1)
    assert differing.max() < vectors.most_differing_signs(0.98) < np.bitwise_count(vectors.sign_codes(a) ^ vectors.sign_codes(a[::-1])).sum(axis=1).mean() / 2
