"""Rebuilding a dated category history without repeated, inverted or overlapping intervals."""

from __future__ import annotations

import datetime as _dt
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regsnap.functions.text import trim_spaces

_OPEN = _dt.date(9999, 12, 31)
_COLUMNS = {"institution_id": pa.int64(), "inn": pa.string(), "category": pa.int32(), "date_start": pa.date32(), "date_end": pa.date32()}


class _Client:
    """One client's intervals, given in order of what counts more: a later one hides earlier ones while it lasts."""

    def __init__(self, institution_id: int, start: _dt.date):
        self.id, self.at = institution_id, start
        self.waiting: list[tuple[_dt.date, tuple]] = []  # ends and values; those below end later
        self.runs: list[list] = []

    def advance(self, to: _dt.date) -> None:
        while self.waiting and self.at < to:
            until, value = self.waiting[-1]
            if until > self.at:
                end = min(until, to)
                if self.runs and self.runs[-1][1] == value and self.runs[-1][3] == self.at:
                    self.runs[-1][3] = end
                else:
                    self.runs.append([self.id, value, self.at, end])
                self.at = end
            if until <= self.at:
                self.waiting.pop()
        self.at = to

    def add(self, start: _dt.date, until: _dt.date, value: tuple) -> None:
        self.advance(start)
        while self.waiting and self.waiting[-1][0] <= until:
            self.waiting.pop()
        self.waiting.append((until, value))


def _sweep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def sent(runs: list[list]) -> pa.RecordBatch:
        rows = [(i, *value, start, None if end == _OPEN else end) for i, value, start, end in runs]
        return pa.record_batch([pa.array(c, k) for c, k in zip(zip(*rows), _COLUMNS.values())], names=list(_COLUMNS))

    client, done = None, []
    for batch in batches:
        for i, inn, category, start, until in zip(*(batch.column(c).to_pylist() for c in ("institution_id", "inn", "category", "date_start", "until"))):
            if client is None or i != client.id:
                if client:
                    client.advance(_OPEN)
                    done += client.runs
                client = _Client(i, start)
            client.add(start, until, (inn, category))
            if len(done) + len(client.runs) > 8192:
                # The last run may go on.
                done += client.runs[:-1]
                del client.runs[:-1]
                if done:
                    yield sent(done)
                done = []
    if client:
        client.advance(_OPEN)
        yield sent(done + client.runs)


def repaired_history(history: DataFrame) -> DataFrame:
    """One row per client and longest unbroken run of dates with the same INN and category.

    On every date the valid row with the latest date_start counts, then the higher category, then
    the greater INN. One ordered pass over each client's intervals finds the runs: it holds only
    intervals that can still come to count, and takes as long as there are rows.
    """
    inn = trim_spaces(F.col("inn"))
    rows = (history.filter("date_end IS NULL OR date_end > date_start")
            .groupBy("institution_id", F.when(inn != "", inn).alias("inn"), F.col("category").cast("int").alias("category"), "date_start")
            .agg(F.max(F.coalesce("date_end", F.lit(_OPEN))).alias("until")))
    n = int(history.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (rows.repartition(n, "institution_id").sortWithinPartitions("institution_id", "date_start", "category", "inn")
            .mapInArrow(_sweep, "institution_id long, inn string, category int, date_start date, date_end date"))
