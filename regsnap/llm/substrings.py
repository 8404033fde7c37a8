"""Removing every byte that a long string repeated from earlier text covers.

A string counts as repeated if the same `LENGTH` bytes start earlier in the corpus. Sorting the
suffixes at all positions would move many times the corpus, so the suffixes are sampled by
content: in every window of LENGTH bytes the GRAM bytes with the smallest hash are its anchor.
Equal windows have equal anchors at the same place, so only text around equal anchors is compared:

1. Neighbouring windows with one anchor form a stretch. Stretches that equal an earlier one are
   repeated as a whole; this takes a few numbers per stretch and settles most copies.
2. Where stretches share an anchor but differ, their texts are fetched and the suffixes at the
   anchors sorted. Prefix hashes and binary search give the common extension of two suffixes in a
   logarithmic number of steps, which is all that the merge sort compares. Common extensions to
   the right and equal hashes to the left tell which single windows occurred before; the bytes of
   every such match are compared in the end.
3. A template filled in differently many times gives one anchor many different stretches. Where
   they are more than one task should sort, their windows are looked up one by one by digest, which
   spreads them over all tasks and gives the same answer.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from regsnap.llm.storage import stored, table

LENGTH, GRAM = 100, 20
# A stretch's text: at most as many windows as places for the anchor, and the last one's bytes.
WIDEST = 2 * LENGTH - GRAM
BASE = 0x9E3779B97F4A7C15
PART_BYTES = 1 << 20
CHUNK_BYTES, SORT_ROWS, WINDOWS_HELD = 4 << 20, 32_768, 200_000
_POWERS = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def _powers(n: int) -> list[np.ndarray]:
    """Powers of the hash base and of its inverse, modulo 2**64."""
    if len(_POWERS[0]) < n:
        for i, base in enumerate((BASE, pow(BASE, -1, 1 << 64))):
            steps = np.full(n, base, np.uint64)
            steps[0] = 1
            _POWERS[i] = np.cumprod(steps)
    return _POWERS


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ x >> np.uint64(30)) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ x >> np.uint64(27)) * np.uint64(0x94D049BB133111EB)
    return x ^ x >> np.uint64(31)


def _prefixes(data: np.ndarray) -> np.ndarray:
    """Polynomial hashes of all prefixes along the last axis."""
    sums = np.zeros((*data.shape[:-1], data.shape[-1] + 1), np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * _powers(data.shape[-1])[0][:data.shape[-1]], axis=-1, out=sums[..., 1:])
    return sums


def stretches(texts: list[bytes]) -> tuple[np.ndarray, ...]:
    """Text number, first window, number of windows, anchor hash and content hash of every stretch."""
    sizes = np.array([len(t) for t in texts], np.int64)
    data, ends = np.frombuffer(b"".join(texts), np.uint8), np.cumsum(sizes)
    last = len(data) - LENGTH + 1
    if last <= 0:
        return tuple(np.zeros(0, kind) for kind in (np.int64, np.int64, np.int64, np.uint64, np.uint64))
    sums, inverse = _prefixes(data), _powers(len(data) + 1)[1]
    grams = _mix((sums[GRAM:] - sums[:-GRAM]) * inverse[:len(data) - GRAM + 1])
    lowest = (grams & np.uint64(0xFFFFFFFF00000000)) | np.arange(len(grams), dtype=np.uint64)
    width, span = 1, LENGTH - GRAM + 1
    while 2 * width <= span:
        lowest = np.minimum(lowest[:-width], lowest[width:])
        width *= 2
    lowest = np.minimum(lowest[:last], lowest[span - width:span - width + last])
    anchor = (lowest & np.uint64(0xFFFFFFFF)).astype(np.int64)
    text = np.repeat(np.arange(len(texts)), sizes)[:last]
    whole = np.arange(last) + LENGTH <= ends[text]
    first = np.flatnonzero(whole & np.concatenate([[True], (np.diff(anchor) != 0) | ~whole[:-1] | (np.diff(text) != 0)]))
    stop = np.flatnonzero(whole & np.concatenate([(np.diff(anchor) != 0) | ~whole[1:] | (np.diff(text) != 0), [True]])) + 1
    count = stop - first
    content = _mix((sums[stop + LENGTH - 1] - sums[first]) * inverse[first] + count.astype(np.uint64))
    of = text[first]
    return of, first - (ends - sizes)[of], count, grams[anchor[first]], content


def _repeated(anchor: np.ndarray, content: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For stretches sorted by anchor, content and place: which equal the one before, and which
    are the first of several contents with one anchor."""
    new_anchor = np.concatenate([[True], anchor[1:] != anchor[:-1]])
    new = new_anchor | np.concatenate([[True], content[1:] != content[:-1]])
    group = np.cumsum(new_anchor) - 1
    return ~new, new & (np.bincount(group, new)[group] > 1)


def _bytes(column: pa.Array) -> list[bytes]:
    return [(t or "").encode() for t in column.to_pylist()]


def _find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        # Long texts are taken in parts that overlap by all but one byte of a window, so none is held hashed as a whole.
        parts = [(i, at, text[at:at + PART_BYTES + LENGTH - 1]) for i, text in enumerate(_bytes(batch.column("text")))
                 for at in range(0, max(len(text) - LENGTH + 1, 1), PART_BYTES)]
        whole, begin = (np.array(x, np.int64) for x in ([p[0] for p in parts], [p[1] for p in parts]))
        texts = [p[2] for p in parts]
        rows, docs = batch.column("row").to_numpy()[whole], batch.column("doc").to_numpy()[whole]
        cuts = np.flatnonzero(np.diff(np.cumsum([0, *map(len, texts)]) // CHUNK_BYTES)) + 1
        for a, b in zip([0, *cuts], [*cuts, len(texts)]):
            of, start, count, anchor, content = stretches(texts[a:b])
            start = start + begin[a:b][of]
            order = np.lexsort((start, rows[a:b][of], docs[a:b][of], content, anchor))
            of, start, count, anchor, content = (x[order] for x in (of + a, start, count, anchor, content))
            # Copies within a batch are settled here, so a much-repeated text is not sent whole.
            settled = _repeated(anchor, content)[0] if len(of) else np.zeros(0, bool)
            key = np.where(settled, _mix((rows[of] + start).astype(np.uint64)), anchor)
            yield pa.record_batch([pa.array(x) for x in (
                key.view(np.int64), content.view(np.int64), docs[of], rows[of], start, count.astype(np.int16), settled)],
                names=["anchor", "content", "doc", "row", "start", "windows", "settled"])


def _by_group(batches: Iterator[pa.RecordBatch], least: int) -> Iterator[pa.Table]:
    """Tables of at least `least` rows (but the last) that hold all rows of their anchors."""
    held, n = [], 0
    for batch in batches:
        held.append(batch)
        n += len(batch)
        if n >= least:
            whole = pa.Table.from_batches(held)
            anchor = whole.column("anchor").to_numpy()
            cut = int(np.searchsorted(anchor, anchor[-1]))
            if cut:
                yield whole.slice(0, cut)
            held, n = whole.slice(cut).combine_chunks().to_batches(), len(whole) - cut
    if n:
        yield pa.Table.from_batches(held)


def _settle(batches: Iterator[pa.RecordBatch], crowd: int) -> Iterator[pa.RecordBatch]:
    """Stretches that equal an earlier one, and the first of each content where an anchor has
    several. Of an anchor's stretches at most `crowd` are held before it counts as crowded."""
    def found(rows: pa.RecordBatch, gone: bool, crowded: np.ndarray) -> pa.RecordBatch:
        rows = rows.select(["anchor", "doc", "row", "start", "windows"])
        return rows.append_column("gone", pa.array(np.full(len(rows), gone))).append_column("crowded", pa.array(crowded))

    held, last, sent_of, sent = None, (0, None), None, 0
    for batch in chain(batches, [None]):
        if batch is not None:
            gone = batch.column("settled").to_numpy(zero_copy_only=False).copy()
            at = np.flatnonzero(~gone)
            if len(at):
                anchor, content = (batch.column(c).to_numpy()[at] for c in ("anchor", "content"))
                gone[at[1:]] = (anchor[1:] == anchor[:-1]) & (content[1:] == content[:-1])
                gone[at[0]] = (anchor[0], content[0]) == last
                last = anchor[-1], content[-1]
            if gone.any():
                yield found(batch.filter(pa.array(gone)), True, np.zeros(gone.sum(), bool))
            fresh = batch.filter(pa.array(~gone))
            held = pa.concat_batches([held, fresh]) if held is not None else fresh
        if held is None or not len(held):
            continue
        anchor = held.column("anchor").to_numpy()
        first = np.flatnonzero(np.concatenate([[True], anchor[1:] != anchor[:-1]]))
        sizes = np.diff(np.append(first, len(anchor)))
        totals = sizes + np.where(anchor[first] == sent_of, sent, 0) if sent else sizes
        # The last anchor may go on in the next batch.
        ready = totals > crowd
        ready[:len(ready) - (batch is not None)] = True
        total = np.repeat(totals, sizes)
        send = np.repeat(ready, sizes) & (total > 1)
        if send.any():
            yield found(held.filter(pa.array(send)), False, total[send] > crowd)
        sent_of, sent = (anchor[-1], totals[-1]) if ready[-1] else (None, 0)
        held = held.slice(len(held) if ready[-1] else first[-1])


def _single_windows(pieces: Iterator[tuple]) -> Iterator[tuple]:
    """(key, doc, row, start, windows, digest, True) of each window in the pieces of text. Of equal
    ones met together only the earliest keeps its digest; the others are known to be repeated."""
    first: dict[bytes, tuple] = {}
    for doc, row, start, windows, text in pieces:
        for i in range(windows):
            place, digest = (doc, row, start + i), xxh3_128_digest(text[i:i + LENGTH])
            earlier = first.setdefault(digest, place)
            if earlier != place:
                first[digest], later = min(earlier, place), max(earlier, place)
                yield hash(later), *later, 1, None, True
        if len(first) > WINDOWS_HELD:
            yield from _with_digests(first)
            first = {}
    yield from _with_digests(first)


def _with_digests(first: dict[bytes, tuple]) -> Iterator[tuple]:
    for digest, place in first.items():
        yield int.from_bytes(digest[:8], "little", signed=True), *place, 1, digest, True


def _fetch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    kinds = [pa.int64()] * 4 + [pa.int16(), pa.binary(), pa.bool_()]
    names = ["anchor", "doc", "row", "start", "windows", "text", "single"]

    def sent(rows: list[tuple]) -> pa.RecordBatch:
        return pa.record_batch([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names=names)

    def pieces(batch: pa.RecordBatch, crowded: bool) -> Iterator[tuple]:
        for text, parts in zip(_bytes(batch.column("doc").field("text")), batch.column("parts").to_pylist()):
            for p in parts:
                if p["crowded"] == crowded:
                    piece = p["doc"], p["row"], p["start"], p["windows"], text[p["start"]:p["start"] + p["windows"] + LENGTH - 1]
                    yield piece if crowded else (p["anchor"], *piece, False)

    for batch in batches:
        out = []
        for row in chain(pieces(batch, False), _single_windows(pieces(batch, True))):
            out.append(row)
            if len(out) == 8192:
                yield sent(out)
                out = []
        if out:
            yield sent(out)


class Suffixes:
    """Suffixes of short texts, each from a place of its own, compared by hashes of prefixes."""

    def __init__(self, data: np.ndarray, sizes: np.ndarray, at: np.ndarray):
        self.data, self.at, self.room = data, at, sizes - at
        self.sums, self.inverse = _prefixes(data), _powers(data.shape[1] + 1)[1]

    def hash(self, i: np.ndarray, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
        return (self.sums[i, end] - self.sums[i, begin]) * self.inverse[begin]

    def common(self, i: np.ndarray, j: np.ndarray) -> np.ndarray:
        """Bytes that suffixes i and j have in common, by binary search over their prefixes."""
        low, high = np.zeros(len(i), np.int64), np.minimum(self.room[i], self.room[j])
        while (low < high).any():
            middle = (low + high + 1) // 2
            same = self.hash(i, self.at[i], self.at[i] + middle) == self.hash(j, self.at[j], self.at[j] + middle)
            low, high = np.where(same, middle, low), np.where(same, high, middle - 1)
        return low

    def less(self, i: np.ndarray, j: np.ndarray) -> np.ndarray:
        """Whether suffix i sorts before suffix j; one that is a prefix of the other comes first."""
        common = self.common(i, j)

        def following(k: np.ndarray) -> np.ndarray:
            inside = common < self.room[k]
            return np.where(inside, self.data[k, np.minimum(self.at[k] + common, self.data.shape[1] - 1)].astype(np.int64), -1)
        return following(i) < following(j)

    def sorted_within(self, first: np.ndarray, size: np.ndarray) -> np.ndarray:
        """Merge sort of all groups at once; suffix k's group has `size[k]` members from `first[k]`."""
        order, width = np.arange(len(first)), 1
        while (size > width).any():
            # Every suffix finds its rank in the neighbouring run by binary search.
            place = np.flatnonzero(size > width)
            inside = place - first[place]
            left = inside // width % 2 == 0
            begin = np.where(left, inside // width + 1, inside // width - 1) * width
            low = np.minimum(begin, size[place])
            high, start = np.minimum(begin + width, size[place]), np.minimum(begin, size[place])
            while (open_ := np.flatnonzero(low < high)).size:
                middle = (low[open_] + high[open_]) // 2
                other, own = order[first[place[open_]] + middle], order[place[open_]]
                before = np.where(left[open_], 0, 1).astype(bool)
                ahead = np.empty(len(open_), bool)
                ahead[~before] = self.less(other[~before], own[~before])
                ahead[before] = ~self.less(own[before], other[before])
                low[open_], high[open_] = np.where(ahead, middle + 1, low[open_]), np.where(ahead, high[open_], middle)
            target = first[place] + np.minimum(inside // (2 * width) * 2 * width, size[place]) + inside % width + low - start
            merged = order.copy()
            merged[target] = order[place]
            order, width = merged, 2 * width
        return order


def repeated_windows(anchor: np.ndarray, windows: np.ndarray, texts: list[bytes]) -> list[tuple[int, int, int]]:
    """For stretches in order of anchor and place: (stretch, first, last) of runs of windows that
    occur in an earlier stretch with the same anchor."""
    sizes = np.array([len(t) for t in texts], np.int64)
    data = np.frombuffer(b"".join(t.ljust(WIDEST, b"\0") for t in texts), np.uint8).reshape(-1, WIDEST)
    # The anchor is the one gram with this hash that all windows of the stretch hold.
    grams = Suffixes(data, sizes, np.zeros(len(texts), np.int64))
    hashes = _mix((grams.sums[:, GRAM:] - grams.sums[:, :-GRAM]) * grams.inverse[:WIDEST - GRAM + 1])
    places = np.arange(WIDEST - GRAM + 1)
    fits = (hashes == anchor[:, None]) & (places >= windows[:, None] - 1) & (places <= LENGTH - GRAM)
    at = fits.argmax(axis=1)
    suffixes = Suffixes(data, sizes, at)
    new = np.concatenate([[True], anchor[1:] != anchor[:-1]])
    begins = np.flatnonzero(new)
    group = np.cumsum(new) - 1
    first, size = begins[group], np.diff(np.append(begins, len(anchor)))[group]
    order = suffixes.sorted_within(first, size)
    common = np.full(len(order), -1)
    pairs = np.flatnonzero(group[1:] == group[:-1]) + 1
    common[pairs] = suffixes.common(order[pairs - 1], order[pairs])
    hits = []
    for before in range(LENGTH - GRAM + 1):
        # Windows that start `before` bytes ahead of their anchor.
        have = np.flatnonzero((at[order] >= before) & (at[order] - before < windows[order]))
        if len(have) < 2:
            continue
        right = np.cumsum(common < LENGTH - before)[have]
        i = order[have]
        left = suffixes.hash(i, at[i] - before, at[i])
        by = np.lexsort((i, left, right))
        right, left, i = right[by], left[by], i[by]
        fresh = np.concatenate([[True], (right[1:] != right[:-1]) | (left[1:] != left[:-1])])
        source = i[np.flatnonzero(fresh)[np.cumsum(fresh) - 1]]
        hits.append(np.stack([i[~fresh], source[~fresh], at[i[~fresh]] - before]))
    if not hits:
        return []
    i, source, window = np.concatenate(hits, axis=1)
    by = np.lexsort((window, source, i))
    i, source, window = i[by], source[by], window[by]
    edge = np.concatenate([[True], (np.diff(i) != 0) | (np.diff(source) != 0) | (np.diff(window) != 1)])
    ends = np.append(np.flatnonzero(edge)[1:], len(i)) - 1
    found = []
    for k, a, j, b in zip(i[edge].tolist(), window[edge].tolist(), source[edge].tolist(), window[ends].tolist()):
        moved = int(at[j] - at[k])
        if texts[k][a:b + LENGTH] != texts[j][a + moved:b + moved + LENGTH]:
            raise ArithmeticError("two different strings have one hash; choose another BASE")
        found.append((k, a, b))
    return found


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Runs of bytes in repeated windows: of stretches, which come first, then of single windows."""
    names, singles = ["row", "start", "end"], []

    def whole_stretches() -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n = int((~batch.column("single").to_numpy(zero_copy_only=False)).sum())
            if n:
                yield batch.slice(0, n)
            if n < len(batch):
                singles.append(batch.slice(n))
                return

    for rows in _by_group(whole_stretches(), SORT_ROWS):
        start, row = rows.column("start").to_numpy(), rows.column("row").to_numpy()
        found = repeated_windows(rows.column("anchor").to_numpy().view(np.uint64), rows.column("windows").to_numpy().astype(np.int64),
                                 rows.column("text").to_pylist())
        if found:
            k, a, b = np.array(found).T
            yield pa.record_batch([pa.array(x) for x in (row[k], start[k] + a, start[k] + b + LENGTH)], names=names)

    key, seen = None, set()
    for batch in chain(singles, batches):
        again = np.zeros(len(batch), bool)
        for i, (anchor, digest) in enumerate(zip(batch.column("anchor").to_pylist(), batch.column("text").to_pylist())):
            if anchor != key:
                key, seen = anchor, set()
            again[i] = digest is None or digest in seen
            seen.add(digest)
        row, start = (batch.column(c).to_numpy()[again] for c in ("row", "start"))
        yield pa.record_batch([pa.array(x) for x in (row, start, start + LENGTH)], names=names)


def merged(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Maximal runs covered by the spans."""
    out: list[tuple[int, int]] = []
    for a, b in sorted(spans):
        if out and a <= out[-1][1]:
            out[-1] = (out[-1][0], max(b, out[-1][1]))
        else:
            out.append((a, b))
    return out


def _remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        kept, removed = [], []
        for text, spans in zip(_bytes(batch.column("doc").field("text")), batch.column("spans").to_pylist()):
            runs = merged([(s["start"], s["end"]) for s in spans or []])
            kept.append(b"".join(text[a:b] for a, b in zip([0, *(b for _, b in runs)], [*(a for a, _ in runs), len(text)])))
            removed.append([{"start": a, "end": b} for a, b in runs])
        kind = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
        yield pa.record_batch([batch.column("doc"), pa.array(kept, pa.binary()), pa.array(removed, kind)],
                              names=["doc", "kept", "removed"])


def _in_order(rows: DataFrame, schema: str, run: Callable, *order: str) -> DataFrame:
    n = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return rows.repartition(n, "anchor").sortWithinPartitions(*order).mapInArrow(run, schema)


def remove_repeated_strings(docs: DataFrame, crowd: int = 4096) -> DataFrame:
    """docs(doc_id, text, ...) -> doc (the input row), kept (the remaining bytes of its UTF-8 text)
    and removed (maximal runs of removed bytes as start and end).

    Every byte covered by 100 bytes that also start earlier, in a smaller doc_id or before in the
    same text, is removed. A null text counts as empty. Rows with a null doc_id come first and
    rows with equal ids follow the order of `docs`. `crowd` is how many different stretches with
    one anchor are sorted in one task; it does not change the result.
    """
    # Stored with their numbers: another read of `docs` may be split, and so numbered, differently.
    # Both joins below take the same rows and columns of it, so the texts are shuffled once.
    texts = stored(docs.select(F.monotonically_increasing_id().alias("row"), F.struct("*").alias("doc")),
                   "numbered-texts").filter("row IS NOT NULL")
    earliest = F.coalesce(F.col("doc.doc_id").cast("long"), F.lit(-(1 << 63)))
    found = texts.select("row", earliest.alias("doc"), "doc.text").mapInArrow(
        _find, "anchor long, content long, doc long, row long, start long, windows short, settled boolean")
    known = stored(_in_order(found, "anchor long, doc long, row long, start long, windows short, gone boolean, crowded boolean",
                             partial(_settle, crowd=crowd), "anchor", "settled", "content", "doc", "row", "start"), "stretches")
    # Lists per text are bounded by the text itself.
    differing = known.filter("NOT gone").groupBy("row").agg(
        F.collect_list(F.struct("anchor", "doc", "row", "start", "windows", "crowded")).alias("parts"))
    fetched = texts.join(differing, "row").select("doc", "parts").mapInArrow(
        _fetch, "anchor long, doc long, row long, start long, windows short, text binary, single boolean")
    parts = _in_order(fetched, "row long, start long, end long", _compare, "single", "anchor", "doc", "row", "start")
    whole = known.filter("gone").select("row", "start", (F.col("start") + F.col("windows") + LENGTH - 1).alias("end"))
    spans = whole.union(parts).groupBy("row").agg(F.collect_list(F.struct("start", "end")).alias("spans"))
    texts = texts.join(spans, "row", "left").select("doc", "spans")
    shape = texts.select("doc", F.lit(b"").alias("kept"), "spans").withColumnRenamed("spans", "removed").schema
    return texts.mapInArrow(_remove, shape)


def documents_without_repeated_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document repeats earlier text, and a digest of what remains."""
    n_removed = F.aggregate("removed", F.lit(0).cast("long"), lambda n, r: n + r["end"] - r["start"])
    return remove_repeated_strings(table(spark, data_dir, "documents").select("doc_id", "text")).select(
        "doc.doc_id", (F.length("kept") + n_removed).alias("n_bytes"), n_removed.alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
