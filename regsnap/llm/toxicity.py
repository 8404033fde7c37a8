"""Severity of toxic language by cumulative-link ordinal regression.

Grades are 0 (not toxic), 1 and 2 (toxic, with few or many telling words). One set of weights over
sparse word features serves all thresholds: P(grade >= k) = sigmoid(weights * features - bound k).
The severity of a text is its expected grade, the sum of these probabilities.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regsnap.llm.storage import stored, table

_WORD = re.compile(r"\w+").findall
STEMS = (4, 5)


def features(text: str | None) -> set[str]:
    """A text's distinct lower-case words, and the stems of the longer ones (marked by a star)."""
    words = set(_WORD((text or "").lower()))
    return words.union(*({w[:n] + "*" for w in words if len(w) > n} for n in STEMS))


class SeverityModel:
    """Weights by feature and the ascending bounds between the grades."""

    def __init__(self, weights: dict[str, float], bounds: np.ndarray):
        self.weights, self.bounds = weights, bounds

    def severity(self, text: str | None) -> float:
        found = features(text) & self.weights.keys()
        score = sum(sorted(self.weights[f] for f in found))
        return float((1 / (1 + np.exp(self.bounds - score))).sum())


def fit_ordinal(x: np.ndarray, grades: np.ndarray, steps: int = 400, ridge: float = 1e-3) -> tuple[np.ndarray, np.ndarray]:
    """Weights and bounds of the cumulative-link model for rows x with grades 0, 1, 2, ..."""
    top = int(grades.max())
    over = grades[:, None] >= np.arange(1, top + 1)
    share = over.mean(axis=0)
    w = np.zeros(x.shape[1] + top)
    w[-top:] = np.log((1 - share) / share)
    # Adam on the mean log-loss of the thresholds.
    m, v = np.zeros_like(w), np.zeros_like(w)
    for step in range(1, steps + 1):
        off = 1 / (1 + np.exp(w[-top:] - (x @ w[:-top])[:, None])) - over
        slope = np.concatenate([x.T @ off.sum(axis=1) / len(x) + ridge * w[:-top], -off.mean(axis=0)])
        m, v = 0.9 * m + 0.1 * slope, 0.99 * v + 0.01 * slope ** 2
        w -= 0.1 * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.99 ** step)) + 1e-8)
    return w[:-top], np.sort(w[-top:])


def _features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [sorted(features(t)) for t in batch.column("text").to_pylist()]
        yield pa.record_batch([batch.column("toxic"), pa.array(found, pa.list_(pa.string()))], names=["toxic", "features"])


def fit(docs: DataFrame, labels: DataFrame, most_rows: int = 8192, most_features: int = 512) -> SeverityModel:
    """Fit on at most `most_rows` labelled documents, picked by a hash of their ids.

    The features are those words and stems that stand out in the toxic ones: in five of them at
    least, and there five times as often as elsewhere. Documents whose number of such features is
    above the median of the toxic ones have grade 2. Without both kinds of labels, every text has
    severity 0.
    """
    picked = (labels.filter("doc_id IS NOT NULL AND toxic IS NOT NULL").groupBy("doc_id").agg(F.max("toxic").cast("long").alias("toxic"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(most_rows))
    sample = stored(docs.select("doc_id", "text").join(F.broadcast(picked), "doc_id").select("toxic", "text")
                    .mapInArrow(_features, "toxic long, features array<string>"), "labelled-features")
    n, bad = sample.agg(F.count("*"), F.coalesce(F.sum("toxic"), F.lit(0))).first()
    if not 0 < bad < n:
        return SeverityModel({}, np.array([np.inf]))
    telling = (sample.select("toxic", F.explode("features").alias("feature")).groupBy("feature")
               .agg(F.sum("toxic").alias("bad"), F.count("*").alias("n"))
               .filter((F.col("bad") >= 5) & (F.col("bad") / bad > 5 * (F.col("n") - F.col("bad") + 1) / (n - bad)))
               .orderBy(F.desc("bad"), "feature").limit(most_features))
    names = [r.feature for r in telling.collect()]
    if not names:
        return SeverityModel({}, np.array([np.inf]))
    place = {f: i for i, f in enumerate(names)}
    rows = sample.select("toxic", F.array_intersect("features", F.array(*map(F.lit, names))).alias("f")).collect()
    x = np.zeros((len(rows), len(names)))
    for i, r in enumerate(rows):
        x[i, [place[f] for f in r.f]] = 1
    toxic, many = np.array([r.toxic for r in rows]), x.sum(axis=1)
    grades = np.where(toxic == 1, 1 + (many > np.median(many[toxic == 1])), 0)
    weights, bounds = fit_ordinal(x, grades)
    return SeverityModel(dict(zip(names, weights.tolist())), bounds)


def _score(model: SeverityModel):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = [model.severity(t) for t in batch.column("doc").field("text").to_pylist()]
            yield pa.record_batch([batch.column("doc"), pa.array(scores, pa.float64())], names=["doc", "severity"])
    return run


def add_severity(docs: DataFrame, model: SeverityModel) -> DataFrame:
    """docs(text, ...) with a column `severity`, in place of one that it may have. A null or empty
    text has the severity of a text without telling words. Rows are kept one for one."""
    packed = docs.select(F.struct("*").alias("doc"))
    scored = packed.mapInArrow(_score(model), packed.select("doc", F.lit(0.0).alias("severity")).schema)
    return scored.select(*[F.col("doc")[c].alias(c) for c in docs.columns if c != "severity"], "severity")


def document_severity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected severity of every document, and whether it counts as toxic."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    model = fit(docs, table(spark, data_dir, "labels"))
    return add_severity(docs, model).select("doc_id", "severity", (F.col("severity") >= 0.5).alias("toxic"))
