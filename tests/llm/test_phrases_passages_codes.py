"""Phrases, repeated passages and vector codes against brute force, on small rows made up here."""

import random
import re
from collections import Counter

import numpy as np
import pytest

from regsnap.llm import passages, phrases, vector_codes, words
from regsnap.llm.fm_index import FMIndex


def made_up_texts():
    r = random.Random(7)
    vocabulary = ["".join(r.choice("abCdeéñ-") for _ in range(r.randint(1, 6))) for _ in range(40)]
    passage = r.choices(vocabulary, k=70)
    texts = [" ".join(r.choices(vocabulary, k=r.randint(1, 160))) for _ in range(40)]
    texts += [" ".join(r.choices(vocabulary, k=r.randint(0, 30)) + passage[i:i + r.randint(45, 70)] + r.choices(vocabulary, k=9)) for i in range(12)]
    texts += [re.sub(" ", lambda m: r.choice([" ", "\t", "  ", ", ", "\n", ". ", "\v"]), t) for t in texts[:20]]
    return [*texts, *texts[30:44], None, "", " \n\t ", "...", "a" * 3000, " ".join(vocabulary * 60), " ".join([vocabulary[0]] * 130), "日本 日本 語"]


def table_of(spark, texts):
    return spark.createDataFrame([(i, t, [None, "en", "und"][i % 3], 1, "x") for i, t in enumerate(texts)],
                                 "doc_id long, text string, lang string, row long, phrase string").repartition(3, "doc_id")


@pytest.mark.parametrize("size", [1 << 20, 64])
def test_words_in_chunks(monkeypatch, size):
    monkeypatch.setattr(words, "CHUNK_BYTES", size)
    raw = [(t or "").encode() for t in made_up_texts()]
    found = {}
    for part in words.words(raw, 3):
        for k in range(part.seen, len(part.start)):
            found[int(part.text[k]), int(part.number[k])] = part.data[part.start[k]:part.end[k]], int(part.mark[k])
    want = {(i, k): w for i, t in enumerate(raw) for k, w in enumerate(t.split())}
    assert {at: w for at, (w, _) in found.items()} == want
    assert len({m for _, m in found.values()}) == len(set(want.values()))


def brute_phrases(rows, least):
    counts = {}
    for text, lang in rows:
        own = counts.setdefault(lang or "und", Counter())
        for piece in re.split(r"[.,;:!?\n-\r]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            w = re.findall(r"[^ \t]+", piece)
            own.update(tuple(w[i:i + n]) for n in range(1, 5) for i in range(len(w) - n + 1))
    out = []
    for lang, f in counts.items():
        kept = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        for p, a in list(kept.items()):
            for k in range(2, len(p)):
                for i in range(len(p) - k + 1):
                    if 100 * a >= 80 * f[p[i:i + k]]:
                        kept.pop(p[i:i + k], None)
        best = []
        for p, a in kept.items():
            score, k = min((2000000 * a // (f[p[:k]] + f[p[k:]]), k) for k in range(1, len(p)))
            best.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        n = sum(a for p, a in f.items() if len(p) == 1)
        out += [(lang, i + 1, p.decode(), -a, left, right, n, -s) for i, (s, a, p, left, right) in enumerate(sorted(best)[:50])]
    return sorted(out)


def test_collocations(spark):
    texts = made_up_texts()
    got = sorted(tuple(r) for r in phrases.collocations(table_of(spark, texts), least=5, top=50).collect())
    assert got == brute_phrases([(t, [None, "en", "und"][i % 3]) for i, t in enumerate(texts)], 5)
    assert len(got) > 60


def test_phrases_with_one_fingerprint_stay_apart(spark):
    docs = table_of(spark, made_up_texts())
    want = {tuple(r) for r in phrases.frequent_phrases(docs, 5).collect()}
    # Ten bits: about every phrase shares its fingerprint with others.
    assert {tuple(r) for r in phrases.frequent_phrases(docs, 5, bits=10).collect()} == want and len(want) > 700


@pytest.mark.parametrize("length", [2, 3, 5, 8])
def test_index_finds_every_place_of_a_window(length):
    r = np.random.default_rng(length)
    rows = [r.integers(1, 4, n) for n in r.integers(length, 2 * length, 15)]
    text = np.concatenate([np.append(x, 0) for x in rows])
    streams = np.zeros((15, 2 * length), int)
    for i, x in enumerate(rows):
        streams[i, :len(x)] = x
    index, found = FMIndex(text, length), 0
    for places, who, low, high in index.search(streams, np.array([len(x) for x in rows])):
        for at, i, a, b in zip(places, who, low, high):
            same = [k for k in range(len(text)) if text[k:k + length].tolist() == rows[i][at:at + length].tolist()]
            assert index.order[a:b].tolist() == same
            found += 1
    assert found == sum(len(x) - length + 1 for x in rows)


@pytest.mark.parametrize("crowd", [1, 4096])
def test_repeated_passages(spark, crowd):
    texts = made_up_texts()
    ids = [None if i in (3, 33, 47) else i // 2 if i < 10 else i for i in range(len(texts))]
    own = [re.findall(r"[^ \t-\r]+", t or "") for t in texts]
    first = {}
    for i, w in sorted(zip(ids, own), key=lambda x: -1 if x[0] is None else x[0]):
        for k in range(len(w) - 49):
            first.setdefault(tuple(w[k:k + 50]), -1 if i is None else i)
    want = []
    for i, w, t in zip(ids, own, texts):
        gone = {j for k in range(len(w) - 49) if first[tuple(w[k:k + 50])] < (-1 if i is None else i) for j in range(k, k + 50)}
        want.append((str(i), str(t), len(w), len(gone), " ".join(x for j, x in enumerate(w) if j not in gone)))
    docs = spark.createDataFrame([(i, t, "n") for i, t in zip(ids, texts)], "doc_id long, text string, kept string").repartition(4, "text")
    got = [(str(r.doc.doc_id), str(r.doc.text), r.n_words, sum(x.end - x.start for x in r.removed), r.kept)
           for r in passages.remove_repeated_passages(docs, crowd).collect()]
    assert sorted(got) == sorted(want) and sum(w[3] for w in want) > 500


def brute_codes(rows, parts, entries, rounds):
    width = -(-max(len(v) for _, v in rows) // parts)
    x = [[[int(np.floor(256 * c)) for c in v] + [0] * (width * parts - len(v))] for _, v in rows]
    x = [[row[0][p * width:(p + 1) * width] for p in range(parts)] for row in x]
    books = [[x[i][p] for i in range(min(entries, len(x)))] for p in range(parts)]

    def error(a, b):
        return sum((i - j) ** 2 for i, j in zip(a, b))
    for step in range(rounds + 1):
        code = [[min(range(len(books[p])), key=lambda e: (error(row[p], books[p][e]), e)) for p in range(parts)] for row in x]
        for p in range(parts) if step < rounds else ():
            for e in range(len(books[p])):
                mine = [row[p] for row, c in zip(x, code) if c[p] == e]
                books[p][e] = [sum(c) // len(mine) for c in zip(*mine)] if mine else books[p][e]
    return books, {i: (bytes(c).hex(), sum(error(row[p], books[p][c[p]]) for p in range(parts))) for (i, _), row, c in zip(rows, x, code)}


@pytest.mark.parametrize("size", [1.0, 1e12])
def test_vector_codes(spark, size):
    r = np.random.default_rng(3)
    rows = [(i, (size * v).tolist()) for i, v in enumerate(r.standard_normal((90, 8)) + 3 * r.integers(0, 3, (90, 1)))]
    rows += [(90, rows[4][1]), (91, rows[4][1][:5]), (92, []), (93, [0.0] * 8)]
    odd = [(94, None), (95, [None] * 8), (96, [float("inf")] * 8)]
    table = spark.createDataFrame([(i, v, None if i % 3 else i % 2, "c") for i, v in rows + odd], "vec_id long, embedding array<double>, label int, code string")
    found, books = vector_codes.encode_vectors(table, parts=4, entries=7, rounds=5)
    want_books, want = brute_codes(rows, 4, 7, 5)
    assert books == want_books
    assert {x.vec_id: (x.code, int(x.error)) for x in found.collect()} == want


def test_bounds_spare_most_comparisons():
    r = np.random.default_rng(1)
    x = np.floor(np.concatenate([100 * i + r.standard_normal((50, 1, 2)) * 9 for i in range(8)]))
    history = [x[::50].swapaxes(0, 1)]
    state = vector_codes.Assignment(history).first(x)
    for _ in range(3):
        history.append(np.floor(np.stack([x[state[0][:, 0] == e, 0].mean(axis=0) for e in range(8)])[None]))
        step = vector_codes.Assignment(history)
        assert step.again(x, *state) == 0
        assert (state[0] == step.first(x)[0]).all()


def test_no_rows(spark):
    docs = table_of(spark, [None]).limit(0)
    vectors = spark.createDataFrame([], "vec_id long, embedding array<float>, label int")
    assert phrases.collocations(docs).count() == passages.remove_repeated_passages(docs).count() == 0
    assert vector_codes.encode_vectors(vectors)[0].count() == 0
