"""The corpus jobs against brute force, on small rows made up here: copies, near copies, nulls,
blanks, special strings, long texts, repeated rows and columns whose names the jobs use too."""

import os
import random

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
import xxhash
from tokenizers import Tokenizer

import corpus_pipeline
from regsnap.llm import (bpe, fragments, lines, packing, simhash, substrings, token_counts, token_files, toxicity,
                         vector_duplicates, vector_search)
from regsnap.llm.storage import new_folder

SCHEMA = "doc_id long, text string, row long, doc string, spans int, lines string, severity string"


def tokenizer(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def made_up_texts():
    r = random.Random(5)
    words = ["".join(r.choice("abcdeéñ") for _ in range(r.randint(1, 7))) for _ in range(90)]
    base = ["\n".join(" ".join(r.choices(words, k=r.randint(1, 25))) for _ in range(r.randint(1, 9))) for _ in range(40)]
    near = [t.replace(" ", f" x{i} ", 1) for i, t in enumerate(base[:12])]
    odd = [None, "", " ", "\n\n\n", "a   b\n c", "it's <|endoftext|> ''s", "日本 ½ İ ΑΣ", "a" * 700, "🙂 é   x\x00y",
           " ".join(words * 40), "a\nb\nc\nd", "z\na\nb\nc"]
    return base + near + odd + base[:9]


@pytest.fixture(scope="module")
def texts():
    return {i: t for i, t in enumerate(made_up_texts())}


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(i, t, 1, "d", 2, "l", "s") for i, t in texts.items()], SCHEMA).repartition(3, "doc_id")


def groups(ids, links):
    low = {i: i for i in ids}
    while True:
        new = dict(low)
        for a, b in links:
            new[a] = new[b] = min(new[a], new[b])
        if new == low:
            return low
        low = new


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_ids_are_the_librarys(name):
    r, code = random.Random(1), fragments.encoder(tokenizer(name))
    some = ["".join(r.choice("ab '\n.!1é́ <|>S ") for _ in range(r.randint(0, 30))) for _ in range(3000)]
    some += [t or "" for t in made_up_texts()]
    ids, at = code.encode_batch(pa.array(some))
    assert code.cuts_certain
    for i, text in enumerate(some):
        want = code.tokenizer.encode(text, add_special_tokens=False).ids
        assert ids[at[i]:at[i + 1]].tolist() == want, text
        assert code.decode(ids[at[i]:at[i + 1]]) == code.tokenizer.decode(want, skip_special_tokens=False)


def test_encode_and_decode(docs, texts):
    own = Tokenizer.from_file(tokenizer("word_bpe_49k.json"))
    rows = bpe.encode_and_decode(docs, tokenizer("word_bpe_49k.json")).collect()
    assert len(rows) == len(texts)
    for r in rows:
        ids = own.encode(texts[r.doc_id] or "", add_special_tokens=False).ids
        assert np.frombuffer(r.ids, "<u4").tolist() == ids and r.n_tokens == len(ids)


@pytest.mark.parametrize("length", [64, 4096])
def test_packing_holds_every_token_once(docs, texts, length):
    own = Tokenizer.from_file(tokenizer("word_bpe_49k.json"))
    pieces = packing.pack_documents(docs, tokenizer("word_bpe_49k.json"), 2, length).collect()
    for i, text in texts.items():
        mine = sorted((p for p in pieces if p.doc_id == i), key=lambda p: p.start)
        assert np.frombuffer(b"".join(p.ids for p in mine), "<u4").tolist() == own.encode(text or "", add_special_tokens=False).ids + [2]
    sizes = {}
    for p in sorted(pieces, key=lambda p: (p.sequence_id, p.offset)):
        assert p.offset == sizes.get(p.sequence_id, 0)
        sizes[p.sequence_id] = p.offset + p.length
    assert all(n == length or n & (n - 1) == 0 for n in sizes.values())


def test_hilbert_neighbours_touch():
    cells = np.stack(np.meshgrid(*[np.arange(8)] * 3), -1).reshape(-1, 3)
    keys = packing.hilbert_key(cells, 3)
    assert sorted(keys) == list(range(512))
    assert (np.abs(np.diff(cells[np.argsort(keys)], axis=0)).sum(axis=1) == 1).all()


def test_token_counts_come_from_the_cache(spark, docs, texts):
    own, cache = sentencepiece.SentencePieceProcessor(model_file=tokenizer("piece_bpe_32k.model")), new_folder(spark, "cache")
    for _ in range(2):
        rows = token_counts.count_tokens(docs, tokenizer("piece_bpe_32k.model"), cache).collect()
        assert {r.doc_id: r.n_tokens for r in rows} == {i: len(own.encode(t or "")) for i, t in texts.items()}
        assert spark.read.parquet(cache).count() == len({t or "" for t in texts.values()})


def test_token_files_and_absent_keys(spark, docs, texts):
    own, folder = Tokenizer.from_file(tokenizer("byte_bpe_50k.json")), new_folder(spark, "files")
    twice = docs.select("doc_id", "text").union(docs.filter("doc_id = 3").select("doc_id", "text"))
    twice = twice.union(spark.sql("SELECT NULL, 'no id' UNION ALL SELECT NULL, NULL"))
    token_files.write_tokens(twice, tokenizer("byte_bpe_50k.json"), 0, folder, shard_ids=500)
    rows, at = sorted(token_files.read_tokens(spark, folder).collect(), key=lambda r: r.start), 0
    assert [r.doc_id for r in rows] == [None, None, *sorted([*texts, 3])]
    nameless = sorted(np.frombuffer(r.ids, "<u4").tolist() for r in rows[:2])
    assert nameless == sorted([own.encode("no id", add_special_tokens=False).ids + [0], [0]])
    for r in rows:
        assert r.start == at
        assert r.doc_id is None or np.frombuffer(r.ids, "<u4").tolist() == own.encode(texts[r.doc_id] or "", add_special_tokens=False).ids + [0]
        at += r.n_tokens
    keys = np.arange(0, 3000, 3)
    shard = token_files.Shard(token_files.write_shard(keys, np.ones(1000, int), bytes(2000), 2))
    assert shard.locate(keys)[0].tolist() == list(range(1000))
    assert not shard.locate(keys + 1)[1].any()


def test_simhash_groups(docs, texts):
    marks = {}
    for i, text in texts.items():
        words = (text or "").encode().lower().split()
        runs = [b" ".join(words[k:k + 3]) for k in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64_intdigest(x, 42) for x in runs]
        marks[i] = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    want = groups(marks, [(a, b) for a in marks for b in marks if (marks[a] ^ marks[b]).bit_count() <= 2])
    assert {r.doc_id: r.component_id for r in simhash.near_duplicates(docs).collect()} == want


def test_near_copies_go_by_text_where_ids_are_shared_or_missing(spark):
    a, b, c = (" ".join(f"{w}{i}" for i in range(30)) for w in "abc")
    docs = spark.createDataFrame([(None, a), (None, c), (2, a), (1, b), (1, a), (None, c)], "doc_id long, text string")
    kept = corpus_pipeline.drop_near_copies(spark, docs, "").collect()
    assert sorted((r.text, r.doc_id) for r in kept) == [(a, 1), (b, 1), (c, None)]


def test_every_pair_within_the_radius_agrees_under_a_mask():
    masks = simhash.covering_masks(2)
    assert all(any(not m & (1 << a | 1 << b) for m in masks) for a in range(64) for b in range(64))


def test_repeated_lines(docs, texts):
    seen, want = set(), {}
    for i, text in texts.items():
        own = (text or "").split("\n")
        full = [k for k, x in enumerate(own) if x.strip(" ")]
        gone = set()
        for s in range(len(full) - 2):
            run = tuple(own[k].strip(" ") for k in full[s:s + 3])
            gone |= set(range(full[s], full[s + 2] + 1)) if run in seen else set()
            seen.add(run)
        want[i] = None if text is None else "\n".join(x for k, x in enumerate(own) if k not in gone)
    rows = lines.remove_repeated_lines(docs).collect()
    assert {r.doc_id: r.text for r in rows} == want and all(r.doc == "d" and r.row == 1 for r in rows)


def test_repeated_runs_of_few_lines_and_many_words(spark):
    long, half, other = (" ".join(f"{w}{i}" for i in range(n)) for w, n in (("a", 51), ("b", 26), ("c", 25)))
    signs = "日月山川" * 13
    texts = [long, f"{half}\n\n{other}", signs, f"new\n {long} \nend", f"{half}\n\n{other}\nend", long, signs, f"{half}\nx", other,
             f"{other}\n{other}", f"{long} more\n{long}"]
    rows = lines.remove_repeated_lines(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert [r.text for r in sorted(rows)] == [*texts[:3], "new\nend", "end", "", "", *texts[7:10], f"{long} more"]


@pytest.mark.parametrize("crowd", [1, 5, 4096])
def test_repeated_strings(docs, texts, crowd):
    # One made-up letter filled in differently gives the text around its gaps many versions.
    letters = {1000 + i: f"{i % 50} Dear {i * i}, " + "thank you for your letter about the blue door. " * 2 + f"Yours, {i}. " * (i % 4)
               for i in range(120)}
    docs = docs.select("doc_id", "text").union(docs.sparkSession.createDataFrame(list(letters.items()), "doc_id long, text string"))
    seen, want = set(), {}
    for i, text in (texts | letters).items():
        raw = (text or "").encode()
        gone = set()
        for s in range(len(raw) - 99):
            gone |= set(range(s, s + 100)) if raw[s:s + 100] in seen else set()
            seen.add(raw[s:s + 100])
        want[i] = bytes(b for k, b in enumerate(raw) if k not in gone)
    assert {r.doc.doc_id: bytes(r.kept) for r in substrings.remove_repeated_strings(docs, crowd).collect()} == want


def test_repeated_strings_in_texts_of_several_parts(spark):
    long = random.Random(5).randbytes(700_000).hex()
    assert len(long) > substrings.PART_BYTES
    texts = [long, f"x{long[900_000:1_150_000]}y", f"abc{long}", long[:99], long[substrings.PART_BYTES - 50:][:100]]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    kept = {r.doc.doc_id: bytes(r.kept).decode() for r in substrings.remove_repeated_strings(docs).collect()}
    assert kept == {0: long, 1: "xy", 2: "abc", 3: long[:99], 4: ""}


def test_repeated_strings_when_files_are_split_differently_later(spark, tmp_path):
    r = random.Random(8)
    texts = [" ".join(str(r.random()) for _ in range(r.randint(10, 40))) for _ in range(12)]
    texts += texts[3:6]
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(8, "doc_id").write.parquet(f"{tmp_path}/docs")
    cut = substrings.remove_repeated_strings(spark.read.parquet(f"{tmp_path}/docs"))
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    try:
        spark.conf.set("spark.sql.files.maxPartitionBytes", "1k")
        kept = {row.doc.doc_id: bytes(row.kept).decode() for row in cut.collect()}
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert kept == dict(enumerate(texts[:12] + [""] * 3))


@pytest.mark.parametrize("crowd", [1, 2, 6, 100])
def test_stretches_are_settled_alike_in_batches_of_any_size(crowd):
    r = random.Random(3)
    rows = sorted((r.randint(0, 12), r.random() < 0.1, r.randint(0, 8), 0, i, 0, 1) for i in range(300))
    names = ["anchor", "settled", "content", "doc", "row", "start", "windows"]
    contents, want = {}, {}
    for anchor, settled, content, _, i, *_ in rows:
        if settled or content in contents.setdefault(anchor, {}):
            want[i] = True, False
        else:
            contents[anchor][content] = i
    for firsts in contents.values():
        want |= {i: (False, len(firsts) > crowd) for i in firsts.values() if len(firsts) > 1}
    for size in (1, 7, 300):
        batches = (pa.RecordBatch.from_pylist([dict(zip(names, x)) for x in rows[k:k + size]]) for k in range(0, 300, size))
        got = {x["row"]: (x["gone"], x["crowded"]) for b in substrings._settle(batches, crowd) for x in b.to_pylist()}
        assert got == want


def test_severity_on_held_out_texts(spark):
    # Invented words stand for insults here.
    r = random.Random(2)
    rows = [(i, " ".join(r.choices("lorem ipsum dolor sit amet elit sed".split(), k=30) + ["grumbo", "snarfel"][:i % 3]), int(i % 3 > 0))
            for i in range(400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic long")
    model = toxicity.fit(docs.select("doc_id", "text"), docs.filter("doc_id < 200").select("doc_id", "toxic"))
    scored = toxicity.add_severity(docs, model).filter("doc_id >= 200").collect()
    assert np.mean([(s.severity >= 0.5) == s.toxic for s in scored]) > 0.95
    nothing = toxicity.fit(docs.select("doc_id", "text"), docs.limit(0))
    assert nothing.severity(None) == 0


@pytest.fixture(scope="module")
def vectors(spark):
    r = np.random.default_rng(4)
    x = r.standard_normal((150, 8)).astype(np.float32)
    x[100:140] = x[:40] + 0.15 * r.standard_normal((40, 8)).astype(np.float32)
    x[140:] = x[0]
    odd = [(900, None), (901, []), (902, [0.0] * 8), (903, [float("nan")] * 8), (904, [None] * 8), (905, [1.0])]
    return x.astype(np.float64), spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)] + odd, "vec_id long, embedding array<float>")


def test_vector_groups(vectors, monkeypatch):
    monkeypatch.setattr(vector_duplicates, "CELL_ROWS", 20)
    x, rows = vectors
    unit = x / np.linalg.norm(x, axis=1)[:, None]
    near = (unit @ unit.T >= 0.9) & ~np.eye(len(x), dtype=bool)
    low = groups(range(len(x)), np.argwhere(near).tolist()) | {i: i for i in range(900, 906)}
    got = {r.vec_id: (r.n_links, r.component_id) for r in vector_duplicates.near_duplicates(rows).collect()}
    assert got == {i: (int(near[i].sum()) if i < 900 else 0, c) for i, c in low.items()}


def test_vectors_meet_those_of_their_length(spark):
    rows = spark.createDataFrame([(1, [1.0, 2.0]), (2, [1.0, 2.0, 3.0]), (3, [2.0, 4.0, 6.0]), (4, [5.0]), (5, [1.0, 2.1]), (6, [1.0, -2.0])], "vec_id long, embedding array<float>")
    assert {r.vec_id: (r.n_links, r.component_id) for r in vector_duplicates.near_duplicates(rows).collect()} == {
        1: (1, 1), 5: (1, 1), 2: (1, 2), 3: (1, 2), 4: (0, 4), 6: (0, 6)}
    assert {(r.query_id, r.vec_id) for r in vector_search.nearest(rows, "true", 5).collect()} == {
        (1, 5), (1, 6), (5, 1), (5, 6), (6, 1), (6, 5), (2, 3), (3, 2)}


def test_nearest_vectors(vectors, monkeypatch):
    monkeypatch.setattr(vector_search, "HELD_QUERIES", 3)
    monkeypatch.setattr(vector_search, "TILE_ROWS", 40)
    x, rows = vectors
    got = {}
    for r in vector_search.nearest(rows, "vec_id % 20 = 0", 20).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append(r.vec_id)
    product = np.round(x @ x.T, 9)
    assert got == {i: sorted((j for j in range(150) if j != i), key=lambda j: (-product[i, j], j))[:20] for i in range(0, 150, 20)}


def test_empty_tables(spark, docs):
    none, word = docs.limit(0), tokenizer("word_bpe_49k.json")
    vec = spark.createDataFrame([], "vec_id long, embedding array<float>")
    for empty in (packing.pack_documents(none, word, 2), bpe.encode_and_decode(none, word), simhash.near_duplicates(none),
                  lines.remove_repeated_lines(none), substrings.remove_repeated_strings(none),
                  vector_duplicates.near_duplicates(vec), vector_search.nearest(vec, "true", 3)):
        assert empty.count() == 0
    folder = new_folder(spark, "no-files")
    token_files.write_tokens(none, word, 0, folder)
    assert token_files.read_tokens(spark, folder).count() == 0
    assert token_counts.count_tokens(none, tokenizer("piece_bpe_32k.model"), new_folder(spark, "cache")).count() == 0
    model = toxicity.fit(none, none.selectExpr("doc_id", "1 AS toxic"))
    assert toxicity.add_severity(none, model).count() == 0


def test_null_ids_and_repeated_rows(docs):
    rows = docs.selectExpr("CASE WHEN doc_id > 5 THEN doc_id END AS doc_id", "text").union(docs.filter("doc_id = 7").select("doc_id", "text"))
    n = rows.count()
    for out in (bpe.encode_and_decode(rows, tokenizer("word_bpe_49k.json")), simhash.near_duplicates(rows),
                lines.remove_repeated_lines(rows), substrings.remove_repeated_strings(rows)):
        assert out.count() == n
