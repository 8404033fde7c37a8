"""Collocations: phrases of two to four words that occur more often than their parts suggest.

Shuffling every word run by its text would take many times the corpus, and most runs are rare. So runs
are counted by fingerprint: prefix polynomials over the word hashes give the fingerprints of all
runs of a text at once, and each task adds up equal ones before the shuffle. A run can be frequent
only if all shorter runs in it are, so each pass leaves out those with a rare part. With each count
goes a pointer to one document that holds the run; only frequent runs are then read from there.
At last every occurrence is checked against that text by a second hash. Whatever shares the
fingerprint of a frequent phrase but reads differently is counted by its own text.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from xxhash import xxh32_intdigest, xxh64_intdigest

from regsnap.llm.key_filter import KeyFilter
from regsnap.llm.storage import stored, table
from regsnap.llm.words import Words, mix, run_hashes, words

LONGEST = 4
BREAKS = b".,;:!?\n\v\f\r"
HELD_RUNS, HELD_PHRASES = 4 << 20, 250_000


class Runs:
    """The word runs of one language in a part of its texts, by the number of their first word."""

    def __init__(self, lang: str, part: Words, documents: np.ndarray, bits: int):
        self.seed, self.part, self.documents = np.uint64(xxh64_intdigest(lang)), part, documents
        self.mask = np.uint64((1 << bits) - 1)

    def _all(self, values: np.ndarray, size: int) -> np.ndarray:
        first = np.arange(max(len(values) - size + 1, 0))
        return run_hashes(values, first, first + size)

    def marks(self, size: int) -> np.ndarray:
        """Fingerprints of the runs from each word, different for each size; those that don't fit into
        a piece of text mean nothing."""
        return mix((self._all(self.part.mark, size) ^ self.seed) & self.mask) & ~np.uint64(3) | np.uint64(size - 1)

    def checks(self, size: int) -> np.ndarray:
        return self._all(self.part.checks(), size)

    def places(self, first: np.ndarray) -> np.ndarray:
        """Pointers to the documents that hold these words."""
        return self.documents[self.part.text[first]]

    def first(self, size: int, known: KeyFilter | None, part_size: int) -> np.ndarray:
        """First words of the runs within one piece of text that were not seen in the chunk before
        and whose parts of `part_size` words are all known."""
        n = max(len(self.part.mark) - size + 1, 0)
        fits = self.part.piece[:n] == self.part.piece[size - 1:size - 1 + n]
        fits[:max(self.part.seen - size + 1, 0)] = False
        if known:
            held = known.has(self.marks(part_size))
            for i in range(size - part_size + 1):
                fits &= held[i:i + n]
        return np.flatnonzero(fits)


def _by_language(batch: pa.RecordBatch, bits: int) -> Iterator[tuple[str, Runs]]:
    texts: dict[str, list[bytes]] = {}
    for lang, text in zip(batch.column("lang").to_pylist(), batch.column("text").to_pylist()):
        texts.setdefault(lang, []).append((text or "").encode().lower())
    for lang, some in texts.items():
        documents = np.array([xxh32_intdigest(t) for t in some], np.uint64)
        for part in words(some, LONGEST - 1, BREAKS):
            yield lang, Runs(lang, part, documents, bits)


def _fingerprints(sizes: tuple[int, ...], known, part_size: int, bits: int):
    """Counts of the fingerprints of the runs of these sizes whose parts are all known, each with a
    pointer to a document."""
    def counted(held: list[tuple]) -> Iterator[pa.RecordBatch]:
        mark, place = (np.concatenate(x) for x in zip(*held))
        order = np.argsort(mark)
        mark = mark[order]
        first = np.flatnonzero(np.concatenate([[True], mark[1:] != mark[:-1]]))
        columns = mark[first].view(np.int64), np.diff(np.append(first, len(mark))), place[order[first]].astype(np.int64)
        for at in range(0, len(first), 1 << 16):
            yield pa.record_batch([pa.array(c[at:at + (1 << 16)]) for c in columns], names=["mark", "n", "place"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, total = [], 0
        for batch in batches:
            for _, runs in _by_language(batch, bits):
                for size in sizes:
                    first = runs.first(size, known and known.value, part_size)
                    held.append((runs.marks(size)[first], runs.places(first)))
                    total += len(first)
                if total > HELD_RUNS:
                    yield from counted(held)
                    held, total = [], 0
        if total:
            yield from counted(held)
    return run


def _spread(place: np.ndarray) -> np.ndarray:
    return place << np.uint64(32) ^ place


def _read(passes: list[tuple], known, wanted, bits: int, strangers: bool):
    """Texts of the runs that `passes` counted and whose fingerprints are known: those in the documents that `wanted` points to, or else
    the `strangers` among them, whose check `wanted` doesn't hold. The first also gives the
    number of all words, without a fingerprint."""
    names = {"mark": pa.int64(), "check": pa.int64(), "lang": pa.string(), "phrase": pa.binary(), "n": pa.int64()}

    def sent(counts: Counter) -> pa.RecordBatch:
        columns = [*zip(*counts), list(counts.values())]
        batch = pa.record_batch([pa.array(c, k) for c, k in zip(columns, names.values())], names=list(names))
        return batch.set_column(3, "phrase", batch.column("phrase").cast(pa.string()))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter = Counter()
        for batch in batches:
            for lang, runs in _by_language(batch, bits):
                part = runs.part
                if not strangers:
                    counts[None, None, lang, b""] += len(part.mark) - part.seen
                for size, parts, part_size in passes:
                    first = runs.first(size, parts and parts.value, part_size)
                    mark = runs.marks(size)[first]
                    at = np.flatnonzero(known.value.has(mark))
                    first, mark = first[at], mark[at]
                    check = runs.checks(size)[first]
                    hit = wanted.value.has(mark ^ (check if strangers else _spread(runs.places(first)))) != strangers
                    for a, m, c in zip(first[hit].tolist(), mark[hit].view(np.int64).tolist(), check[hit].view(np.int64).tolist()):
                        text = b" ".join(part.data[i:j] for i, j in zip(part.start[a:a + size].tolist(), part.end[a:a + size].tolist()))
                        counts[m, c, lang, text] += 1
                if len(counts) > HELD_PHRASES:
                    yield sent(counts)
                    counts = Counter()
        if counts:
            yield sent(counts)
    return run


def frequent_phrases(docs: DataFrame, least: int = 30, bits: int = 64) -> DataFrame:
    """docs(text, lang) -> lang, phrase, f: counts of all runs of one to four words that occur
    `least` times or more in a language, and of all its words under the phrase ''.

    A-Z count as a-z. Words are what spaces and tabs separate, and no phrase goes across one of
    .,;:!? or a line end. A null language is `und`, a null text is empty. Other columns are ignored.
    Fingerprints have `bits` bits; fewer mean more phrases to tell apart, not other counts.
    """
    spark = docs.sparkSession
    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text")
    known, seen, frequent, passes = KeyFilter(), None, [], []
    for sizes, part_size in (((1,), 1), ((2,), 1), ((3, 4), 2)):
        passes += [(size, seen, part_size) for size in sizes]
        found = texts.mapInArrow(_fingerprints(sizes, seen, part_size, bits), "mark long, n long, place long")
        frequent.append(stored(found.groupBy("mark").agg(F.sum("n").alias("n"), F.min("place").alias("place"))
                               .filter(F.col("n") >= least), "frequent-fingerprints"))
        known.add(frequent[-1].select("mark"))
        seen = spark.sparkContext.broadcast(known)
    counts = frequent[0].union(frequent[1]).union(frequent[2])
    spread = F.col("mark").bitwiseXOR(F.shiftleft("place", 32)).bitwiseXOR(F.col("place"))
    schema = "mark long, check long, lang string, phrase string, n long"
    pointers = spark.sparkContext.broadcast(KeyFilter().add(counts.select(spread)))
    read = stored(texts.mapInArrow(_read(passes, seen, pointers, bits, False), schema), "phrases-read")
    spelled = stored(read.filter("mark IS NOT NULL").groupBy("mark").agg(F.min(F.struct("lang", "phrase", "check")).alias("of"))
                     .join(counts.select("mark", "n"), "mark").select("mark", "of.*", "n"), "phrases-spelled")
    checked = spark.sparkContext.broadcast(KeyFilter().add(spelled.select(F.col("mark").bitwiseXOR(F.col("check")))))
    others = stored(texts.mapInArrow(_read(passes, seen, checked, bits, True), schema).groupBy("mark", "lang", "phrase").agg(F.sum("n").alias("n")), "other-phrases")
    taken = others.groupBy("mark").agg(F.sum("n").alias("taken"))
    exact = spelled.join(taken, "mark", "left").select("lang", "phrase", (F.col("n") - F.coalesce("taken", F.lit(0))).alias("f"))
    totals = read.filter("mark IS NULL").groupBy("lang", "phrase").agg(F.sum("n").alias("f"))
    return exact.union(others.select("lang", "phrase", "n")).filter(F.col("f") >= least).union(totals)


def collocations(docs: DataFrame, least: int = 30, share: int = 80, top: int = 2000) -> DataFrame:
    """docs(text, lang) -> lang, rank, phrase, a, l, r, n, score: each language's best phrases.

    `a` is the phrase's count and `n` that of all words. Of all ways to cut the phrase in two, with
    counts `l` and `r`, the one with the lowest score 2000000 * a / (l + r) counts (rounded down;
    ties go to the shortest first part). Phrases are left out if a longer frequent one holds them in
    `share` percent of their occurrences or more. Equal scores are ordered by count, then by text.
    """
    counts = stored(frequent_phrases(docs, least), "phrases")
    long = counts.filter("phrase LIKE '% %'").withColumn("w", F.split("phrase", " "))
    parts = long.select("lang", F.col("f").alias("of"), F.explode(F.expr("""flatten(transform(sequence(2, size(w)), n ->
        transform(sequence(1, size(w) - n + 1), i -> IF(n < size(w), array_join(slice(w, i, n), ' '), NULL))))""")).alias("phrase"))
    held = parts.filter("phrase IS NOT NULL").groupBy("lang", "phrase").agg(F.max("of").alias("longer"))
    kept = long.join(held, ["lang", "phrase"], "left").filter(F.expr(f"longer IS NULL OR 100 * longer < {share} * f"))
    cuts = kept.select("lang", "phrase", F.col("f").alias("a"), F.explode(F.expr("""transform(sequence(1, size(w) - 1), k -> struct(
        k, array_join(slice(w, 1, k), ' ') AS head, array_join(slice(w, k + 1, size(w)), ' ') AS rest))""")).alias("cut"))

    def count_of(part: str, name: str) -> DataFrame:
        return counts.select("lang", F.col("phrase").alias(part), F.col("f").alias(name))

    scored = (cuts.select("lang", "phrase", "a", "cut.*").join(count_of("head", "l"), ["lang", "head"]).join(count_of("rest", "r"), ["lang", "rest"])
              # Decimals, as the product may pass 64 bits.
              .withColumn("score", F.expr("CAST(2000000 * CAST(a AS DECIMAL(20, 0)) div (l + r) AS LONG)"))
              .groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut")).select("lang", "phrase", "a", "cut.*"))
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    best = scored.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= top)
    totals = counts.filter("phrase = ''").select("lang", F.col("f").alias("n"))
    return best.join(totals, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")


def document_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2,000 strongest collocations of each language."""
    return collocations(table(spark, data_dir, "documents"))
