"""Removing every word that a long passage repeated from an earlier document covers.

A passage is repeated if the same `LENGTH` words also stand in a document with a smaller id.

1. In every window of LENGTH words the GRAM words with the smallest hash are its anchor. Equal
   windows have equal anchors, so a window can be repeated only if its anchor is known from
   another document. Neighbouring windows with one anchor form a stretch of text.
2. Stretches with shared anchors are dealt over the tasks by anchor. Each task builds compressed
   full-text indexes of the different stretches it gets and streams the stretches through them: a
   backward search gives, window by window, all places with the same words, the earliest first.
3. A template filled in differently many times gives one anchor many different stretches. Where they
   are more than one index should hold, their windows are looked up one by one by digest, which
   spreads them over all tasks and gives the same answer.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from regsnap.llm.fm_index import FMIndex
from regsnap.llm.key_filter import KeyFilter
from regsnap.llm.storage import stored, table
from regsnap.llm.substrings import merged
from regsnap.llm.words import Words, run_hashes, words

LENGTH, GRAM = 50, 5
HELD_STRETCHES, INDEX_WORDS = 100_000, 400_000
NO_ID = -(1 << 63)


def stretches(part: Words) -> tuple[np.ndarray, ...]:
    """First window, number of windows, anchor hash and content hash of every stretch."""
    last = len(part.mark) - LENGTH + 1
    if last <= 0:
        return tuple(np.zeros(0, kind) for kind in (np.int64, np.int64, np.uint64, np.uint64))
    first = np.arange(len(part.mark) - GRAM + 1)
    grams = run_hashes(part.mark, first, first + GRAM)
    lowest = (grams & np.uint64(0xFFFFFFFF00000000)) | first.astype(np.uint64)
    width, span = 1, LENGTH - GRAM + 1
    while 2 * width <= span:
        lowest = np.minimum(lowest[:-width], lowest[width:])
        width *= 2
    anchor = (np.minimum(lowest[:last], lowest[span - width:span - width + last]) & np.uint64(0xFFFFFFFF)).astype(np.int64)
    whole = part.text[:last] == part.text[LENGTH - 1:]
    cut = (np.diff(anchor) != 0) | (np.diff(part.text[:last]) != 0)
    first = np.flatnonzero(whole & np.concatenate([[True], cut | ~whole[:-1]]))
    stop = np.flatnonzero(whole & np.concatenate([cut | ~whole[1:], [True]])) + 1
    return first, stop - first, grams[anchor[first]], run_hashes(part.mark, first, stop + LENGTH - 1)


def _parts(batch: pa.RecordBatch) -> Iterator[Words]:
    yield from words([(t or "").encode() for t in batch.column("text").to_pylist()], LENGTH - 1)


def _anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The different stretches of a batch, and the smallest and greatest document of each."""
    for batch in batches:
        found = [(anchor, content, batch.column("doc").to_numpy()[part.text[first]])
                 for part in _parts(batch) for first, _, anchor, content in [stretches(part)]]
        if not sum(len(x[0]) for x in found):
            continue
        anchor, content, doc = (np.concatenate(x) for x in zip(*found))
        by = np.lexsort((doc, content, anchor))
        anchor, content, doc = anchor[by], content[by], doc[by]
        first = np.flatnonzero(np.concatenate([[True], (np.diff(anchor) != 0) | (np.diff(content) != 0)]))
        last = np.append(first[1:], len(by)) - 1
        yield pa.record_batch([pa.array(x) for x in (anchor[first].view(np.int64), content[first].view(np.int64), doc[first], doc[last])],
                              names=["anchor", "content", "low", "high"])


def _send(shared, crowded):
    """Texts of stretches with shared anchors. Of equal ones met together only the earliest keeps
    its text; later documents' are known to be repeated."""
    kinds = {"anchor": pa.int64(), "text": pa.binary(), "single": pa.bool_(), "doc": pa.int64(), "row": pa.int64(), "start": pa.int64(), "windows": pa.int64()}

    def sent(rows: list[tuple]) -> pa.RecordBatch:
        return pa.record_batch([pa.array(c, k) for c, k in zip(zip(*rows), kinds.values())], names=list(kinds))

    def pieces(batch: pa.RecordBatch) -> Iterator[tuple]:
        docs, rows = batch.column("doc").to_pylist(), batch.column("row").to_pylist()
        for part in _parts(batch):
            first, count, anchor, _ = stretches(part)
            at = np.flatnonzero(shared.value.has(anchor))
            first, count, anchor = first[at], count[at], anchor[at]
            many = crowded.value.has(anchor)
            for a, n, key, single, i, number in zip(first.tolist(), count.tolist(), anchor.view(np.int64).tolist(), many.tolist(),
                                                    part.text[first].tolist(), part.number[first].tolist()):
                own = part.data[part.start[a]:part.end[a + n + LENGTH - 2]].split()
                if single:
                    for k in range(n):
                        digest = xxh3_128_digest(b" ".join(own[k:k + LENGTH]))
                        yield (int.from_bytes(digest[:8], "little", signed=True), digest, True), (docs[i], rows[i], number + k, 1)
                else:
                    yield (key, b" ".join(own), False), (docs[i], rows[i], number, n)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        earliest: dict[tuple, tuple] = {}
        out: list[tuple] = []
        for batch in batches:
            for key, place in pieces(batch):
                known = earliest.setdefault(key, place)
                if known[0] > place[0]:
                    earliest[key] = place
                if known[0] != place[0]:
                    late = max(known, place)
                    out.append((hash(late), None, False, *late))
                elif known is not place:
                    out.append((*key, *place))
                if len(out) >= 8192:
                    yield sent(out)
                    out = []
                if len(earliest) >= HELD_STRETCHES:
                    yield from map(sent, _slices([(*k, *p) for k, p in earliest.items()]))
                    earliest = {}
        yield from map(sent, _slices(out + [(*k, *p) for k, p in earliest.items()]))
    return run


def _slices(rows: list) -> Iterator[list]:
    for at in range(0, len(rows), 8192):
        yield rows[at:at + 8192]


def repeated_windows(texts: list[bytes], docs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Texts (by number) and windows in them whose words also stand in a text of a smaller document."""
    by = np.argsort(docs, kind="stable")
    numbers: dict[bytes, int] = {}
    rows = [np.array([numbers.setdefault(w, len(numbers) + 1) for w in texts[i].split(b" ")], np.int32) for i in by.tolist()]
    sizes = np.array([len(r) for r in rows])
    streams = np.zeros((len(rows), sizes.max() + 1), np.int32)
    inside = np.arange(streams.shape[1]) < sizes[:, None]
    streams[inside] = np.concatenate(rows)
    # The index holds the texts by document, so the first place of a range is the earliest.
    index = FMIndex(streams[np.arange(streams.shape[1]) <= sizes[:, None]], LENGTH)
    doc_at = np.append(np.repeat(docs[by], sizes + 1), np.full(LENGTH, np.iinfo(np.int64).max))
    found = []
    for at, row, low, _ in index.search(streams, sizes):
        hit = doc_at[index.order[low]] < docs[by[row]]
        found.append(np.stack([by[row[hit]], at[hit]]))
    text, window = np.concatenate(found, axis=1)
    return text, window


def _search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Runs of words in repeated windows, from rows in order of anchor, text and document."""
    def spans(rows: list, starts: list, ends: list) -> pa.RecordBatch:
        return pa.record_batch([pa.array(x, pa.int64()) for x in (rows, starts, ends)], names=["row", "start", "end"])

    def looked_up(held: list[tuple]) -> pa.RecordBatch:
        _, texts, docs, rows, starts = zip(*held)
        text, window = repeated_windows(list(texts), np.array(docs))
        by = np.lexsort((window, text))
        text, window = text[by], window[by]
        edge = np.concatenate([[True], (np.diff(text) != 0) | (np.diff(window) != 1), [True]])[:len(text) + 1]
        first, last = np.flatnonzero(edge[:-1]), np.flatnonzero(edge[1:])
        of, begin = text[first], np.array(starts)
        return spans(np.array(rows)[of], begin[of] + window[first], begin[of] + window[last] + LENGTH)

    held, group, size, last, earliest = [], [], 0, (None, None), None
    for batch in batches:
        done = [], [], []
        for anchor, text, single, doc, row, start, windows in zip(*(batch.column(c).to_pylist() for c in ("anchor", "text", "single", "doc", "row", "start", "windows"))):
            if anchor != last[0]:
                # Texts of one document can't repeat each other.
                if len({g[2] for g in group}) > 1:
                    held += group
                    size += sum(g[1].count(b" ") + 2 for g in group)
                group = []
                if size >= INDEX_WORDS:
                    yield looked_up(held)
                    held, size = [], 0
            if (anchor, text) != last:
                last, earliest = (anchor, text), doc
            if text is None or doc > earliest:
                for column, value in zip(done, (row, start, start + windows + LENGTH - 1)):
                    column.append(value)
            elif not single:
                group.append((anchor, text, doc, row, start))
        yield spans(*done)
    if len({g[2] for g in group}) > 1:
        held += group
    if held:
        yield looked_up(held)


def _keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    kind = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
    for batch in batches:
        kept, n_words, removed = [], [], []
        for text, spans in zip(batch.column("doc").field("text").to_pylist(), batch.column("spans").to_pylist()):
            own = (text or "").encode().split()
            runs = merged([(s["start"], s["end"]) for s in spans or []])
            n_words.append(len(own))
            removed.append([{"start": a, "end": b} for a, b in runs])
            for a, b in reversed(runs):
                del own[a:b]
            kept.append(b" ".join(own))
        yield pa.record_batch([batch.column("doc"), pa.array(kept, pa.binary()).cast(pa.string()), pa.array(n_words, pa.int64()), pa.array(removed, kind)],
                              names=["doc", "kept", "n_words", "removed"])


def remove_repeated_passages(docs: DataFrame, crowd: int = 4096) -> DataFrame:
    """docs(doc_id, text, ...) -> doc (the input row), kept (its remaining words, joined by single
    spaces), n_words (before) and removed (maximal runs of removed words as start and end).

    Every word covered by 50 words that also stand in a document with a smaller doc_id is removed.
    Words are what ASCII blanks separate. A null text has no words. Rows with a null doc_id come before
    all others; they and rows with equal ids don't repeat each other. `crowd` is how many different
    stretches with one anchor an index takes; it does not change the result.
    """
    spark = docs.sparkSession
    # Stored with their numbers: another read of `docs` may be split, and so numbered, differently.
    texts = stored(docs.select(F.monotonically_increasing_id().alias("row"), F.struct("*").alias("doc")), "numbered-texts")
    plain = texts.select("row", F.coalesce(F.col("doc.doc_id").cast("long"), F.lit(NO_ID)).alias("doc"), "doc.text")
    anchors = stored(plain.mapInArrow(_anchors, "anchor long, content long, low long, high long")
                     .groupBy("anchor", "content").agg(F.min("low").alias("low"), F.max("high").alias("high"))
                     .groupBy("anchor").agg(F.min("low").alias("low"), F.max("high").alias("high"), F.count("*").alias("different"))
                     .filter("low < high").select("anchor", "different"), "shared-anchors")
    shared = spark.sparkContext.broadcast(KeyFilter().add(anchors.select("anchor")))
    crowded = spark.sparkContext.broadcast(KeyFilter().add(anchors.filter(F.col("different") > crowd).select("anchor")))
    n = int(spark.conf.get("spark.sql.shuffle.partitions"))
    spans = (plain.mapInArrow(_send(shared, crowded), "anchor long, text binary, single boolean, doc long, row long, start long, windows long")
             .repartition(n, "anchor").sortWithinPartitions("anchor", "text", "doc").mapInArrow(_search, "row long, start long, end long"))
    # Lists per text are bounded by the text itself.
    found = texts.join(spans.groupBy("row").agg(F.collect_list(F.struct("start", "end")).alias("spans")), "row", "left").select("doc", "spans")
    shape = found.select("doc", F.lit("").alias("kept"), F.lit(0).cast("long").alias("n_words"), F.col("spans").alias("removed")).schema
    return found.mapInArrow(_keep, shape)


def documents_without_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many of each document's words earlier documents already hold, and a digest of the others."""
    n_removed = F.aggregate("removed", F.lit(0).cast("long"), lambda n, r: n + r["end"] - r["start"])
    return remove_repeated_passages(table(spark, data_dir, "documents").select("doc_id", "text")).select(
        "doc.doc_id", "n_words", n_removed.alias("n_removed"), F.sha2(F.col("kept").cast("binary"), 256).alias("kept_sha256"))
